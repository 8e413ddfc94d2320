"""The expanding pivot and report sizing against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F
from panelfold.operators.reshape import merge_slices, pivot_snapshots
from panelfold.spec import COVERAGE_SCHEMA, RATING_SCHEMA, REQUEST_SCHEMA, VALUATION_SCHEMA

KEYS = ["code", "name", "sector"]


def random_long(seed: int, n: int = 120):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        code = rng.choice(["A", "B", "C", None])
        name = rng.choice(["x", None])
        sector = rng.choice(["s", "t", None])
        day = rng.choice(["20250101", "20250102", "20250103"])
        value = rng.choice([1.0, 2.0, float("nan"), None, float(i)])
        rows.append((day, code, name, sector, value))
    return rows


def brute_pivot(rows, dates):
    """Every combination of one row per date for each key; a date without rows gives None."""
    keys = {(c, n, s) for _, c, n, s, _ in rows}
    out = []
    for k in keys:
        per_day = []
        for d in dates:
            vals = [v for dd, c, n, s, v in rows if dd == d and (c, n, s) == k]
            per_day.append(vals or [None])
        for combo in itertools.product(*per_day):
            out.append((*k, *combo))
    return out


def canon(rows):
    def c(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(c(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_pivot_matches_brute_force(spark):
    dates = ["20250103", "20250102", "20250101"]
    for seed in range(3):
        rows = random_long(seed)
        df = spark.createDataFrame(rows, "target_date string, code string, name string, sector string, v double")
        wide = pivot_snapshots(df, KEYS, ["v"], dates)
        assert wide.columns == KEYS + [f"v_{d}" for d in dates]
        assert canon(wide.collect()) == canon(brute_pivot(rows, dates))
        # The result does not depend on how the input is partitioned.
        again = pivot_snapshots(df.repartition(7, "v"), KEYS, ["v"], dates)
        assert canon(again.collect()) == canon(wide.collect())


def test_pivot_of_two_days_equals_merged_slices(spark):
    rows = random_long(11)
    df = spark.createDataFrame(rows, "target_date string, code string, name string, sector string, v double")
    wide = pivot_snapshots(df, KEYS, ["v"], ["20250102", "20250101"])
    a = df.where("target_date = '20250102'").select(*KEYS, F.col("v").alias("v_20250102"))
    b = df.where("target_date = '20250101'").select(*KEYS, F.col("v").alias("v_20250101"))
    assert canon(merge_slices(a, [b], KEYS).collect()) == canon(wide.collect())


def make_tables(spark, seed: int):
    """Made-up feeds with repeats and NULL codes."""
    rng = random.Random(seed)
    days = ["20250401", "20250402", "20250403", "20250404 ", "20250407"]
    cov, val, rat = [], [], []
    for _ in range(60):
        d, c = rng.choice(days), rng.choice(["1", "2", "3", "4", None])
        cov.append((d, c, rng.choice(["n1", "n2"]), f"a{rng.randint(0, 3)}", None, "c"))
    for _ in range(50):
        d, c = rng.choice(days), rng.choice(["1", "2", "3", "5", None])
        val.append((d, c, rng.choice(["s1", "s2", None]), 1.0, None, None, None, None, None))
    for _ in range(40):
        d, c = rng.choice(days), rng.choice(["1", "2", "4"])
        rat.append((d, c, 2.0, *([None] * 13)))
    periods = ["20250401-0403", "20250401-0407", "20250402", " 20250404 ", "20250405-0406", "bad", None]
    reqs = [(i, None, None, p, "s") for i, p in enumerate(periods)]
    return (
        spark.createDataFrame(cov, COVERAGE_SCHEMA),
        spark.createDataFrame(val, VALUATION_SCHEMA),
        spark.createDataFrame(rat, RATING_SCHEMA),
        spark.createDataFrame(reqs, REQUEST_SCHEMA),
    )
