"""Reports and panel figures as of an earlier time, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from panelfold.operators.enrich import long_frame
from panelfold.plans import panel
from panelfold.spec import ARRIVAL_SCHEMA, COVERAGE_SCHEMA, RATING_SCHEMA, VALUATION_SCHEMA

DAY = "20250401"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 4, 1, hour, tzinfo=dt.timezone.utc)


def tables(spark):
    spine = [(DAY, "A", "a", "old", None, None), (DAY, "A", "a", "new", None, None), (DAY, None, "n", "x", None, None)]
    valuation = [(DAY, "A", "s", 5.0, None, None, None, None, None)]
    ratings = [(DAY, "A", 3.0, 10**17 + 1, *[None] * 12)]
    arrivals = [("coverage_daily", DAY, "A", at(9)), ("coverage_daily", DAY, "A", at(12)), ("coverage_daily", DAY, None, at(9))]
    arrivals += [("valuation_daily", DAY, "A", at(10)), ("valuation_daily", DAY, "A", at(15)), ("valuation_daily", DAY, "B", at(11))]
    schemas = (COVERAGE_SCHEMA, VALUATION_SCHEMA, RATING_SCHEMA, ARRIVAL_SCHEMA)
    return [spark.createDataFrame(rows, schema) for rows, schema in zip((spine, valuation, ratings, arrivals), schemas)]


def test_catching_up_shuffles_only_the_changed_days(spark, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(panel, "long_frame", lambda *frames: read.append(frames) or long_frame(*frames))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        (row,) = panel.catch_up_panel(*tables(spark), "2025-04-01 10:30:00 UTC", str(tmp_path / "panel")).collect()
        plans = [df._jdf.queryExecution().sparkPlan().toString() for df in read[-1]]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert row.target_date == DAY and row.n_rows == 3
    assert all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)
