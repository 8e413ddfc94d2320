"""Period strings and cell text follow their rules exactly."""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from panelfold.functions.dates import is_valid_day, resolve_period
from panelfold.operators.periods import period_bounds, with_period_bounds

PERIODS = [
    ("20250825", ("2025-08-25", "2025-08-25")),
    ("20250801-0831", ("2025-08-01", "2025-08-31")),
    ("20250801- 0831", ("2025-08-01", "2025-08-31")),
    ("20241230-20250106", ("2024-12-30", "2025-01-06")),
    ("20251225-0105", ("2025-12-25", "2025-01-05")),
    ("20240201-0229", ("2024-02-01", "2024-02-29")),
    ("20250201-0229", None),
    ("2025-08-01", None),
    ("20250801-", None),
    ("202581", None),
    (" 20250401　-\t0430 ", ("2025-04-01", "2025-04-30")),
    ("20240601 - 20240630", ("2024-06-01", "2024-06-30")),
    ("", None),
    (None, None),
    ("2024121", None),
    ("-0430", None),
    ("20250401-0430-0501", None),
    ("２０２５０４０１", None),
    ("00000101", None),
    ("20250401-04a0", None),
]


def test_period_strings(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PERIODS)], "i int, period string")
    got = {r.i: r for r in with_period_bounds(df).collect()}
    direct = {r.i: r.b for r in df.select("i", resolve_period(F.col("period")).alias("b")).collect()}
    for i, (text, want) in enumerate(PERIODS):
        bounds = (str(got[i].start_date), str(got[i].end_date)) if got[i].start_date else None
        assert bounds == want, text
        assert (str(direct[i].start_date), str(direct[i].end_date)) == (want or ("None", "None"))
        if want is None:
            with pytest.raises(ValueError):
                period_bounds(text)
        else:
            assert period_bounds(text) == tuple(w.replace("-", "") for w in want)


def test_valid_days(spark):
    cases = {"20240229": True, "20250229": False, "20250230": False, "2025-02-04": False, "20250204 ": False,
             "00000101": False, "99991231": True, "2025021": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.v for r in df.select("d", is_valid_day(F.col("d")).alias("v")).collect()}
    assert got == cases


CELLS = [
    (None, ""),
    (float("nan"), ""),
    (3.0, "3.0"),
    (1e7, "10000000.0"),
    (12345678.9, "12345678.9"),
    (0.0001, "0.0001"),
    (0.00001, "1e-05"),
    (1e16, "1e+16"),
    (float("inf"), "inf"),
    (float("-inf"), "-inf"),
    (-0.0, "-0.0"),
    (2e23, "2e+23"),
    (2391.0, "2391.0"),
    (0.1 + 0.2, "0.30000000000000004"),
]
