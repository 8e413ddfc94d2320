"""Streaming jobs: results after a restart equal the batch result over all rows.

Rows are made up for the test and land in a folder in two drops; the second
drop holds late rows for older days and side rows that come before their
coverage rows.
"""

from __future__ import annotations

import datetime as dt
import os

from panelfold.operators import audits
from panelfold.spec import ARRIVAL_SCHEMA, COVERAGE_SCHEMA, RATING_SCHEMA, SNAPSHOT_SCHEMAS, VALUATION_SCHEMA
from panelfold.streaming import feeds

COV_1 = [
    ("20250402", "1", "n", "a-new", "b-new", None),
    ("20250401", "2", "m", "a2", None, "c2"),
    ("20250401", None, "z", "a0", "b0", "c0"),
    ("2025-04-03", "3", "k", "a3", None, None),
]
COV_2 = [
    ("20250401", "1", "n", "a-old", "b-old", "c-old"),
    ("20250403", "2", "m", "a2-new", None, None),
    ("20250402", "4", "p", "a4", "b4", "c4"),
    ("20250402 ", "4", "p", "a4", "b4", "c4"),
]
VAL_1 = [("20250402", "4", "s", 1.0, None, None, None, None, None), ("20250401", None, "s", 1.0, None, None, None, None, None)]
VAL_2 = [("20250402", "1", "s", 1.0, None, None, None, None, None), ("20250401", "2", "t", 2.0, None, None, None, None, None)]
RAT_1 = [("20250403", "2", 3.0, *([None] * 13))]
RAT_2 = [("20250402", "4", 3.0, *([None] * 13)), ("20250402", "4", 3.5, *([None] * 13))]


def drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_feed_coverage_resume(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for rows, schema, name in ((COV_1, COVERAGE_SCHEMA, "cov"), (VAL_1, VALUATION_SCHEMA, "val"), (RAT_1, RATING_SCHEMA, "rat")):
        drop(spark, rows, schema, src, name)

    def run():
        streams = [
            feeds.read_stream(spark, os.path.join(src, n), t)
            for n, t in (("cov", "coverage_daily"), ("val", "valuation_daily"), ("rat", "rating_daily"))
        ]
        feeds.start_feed_coverage(*streams, table, ckpt)

    run()
    for rows, schema, name in ((COV_2, COVERAGE_SCHEMA, "cov"), (VAL_2, VALUATION_SCHEMA, "val"), (RAT_2, RATING_SCHEMA, "rat")):
        drop(spark, rows, schema, src, name)
    run()
    run()
    want = audits.daily_feed_coverage(
        spark.createDataFrame(COV_1 + COV_2, COVERAGE_SCHEMA),
        spark.createDataFrame(VAL_1 + VAL_2, VALUATION_SCHEMA),
        spark.createDataFrame(RAT_1 + RAT_2, RATING_SCHEMA),
    )
    assert canon(feeds.read_feed_coverage(spark, table)) == canon(want)


def test_quarantine_resume(spark, tmp_path):
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    drop(spark, COV_1, COVERAGE_SCHEMA, src, "")
    feeds.start_quarantine(feeds.read_stream(spark, src, "coverage_daily"), clean, quarantine, ckpt)
    drop(spark, COV_2, COVERAGE_SCHEMA, src, "")
    feeds.start_quarantine(feeds.read_stream(spark, src, "coverage_daily"), clean, quarantine, ckpt)
    feeds.start_quarantine(feeds.read_stream(spark, src, "coverage_daily"), clean, quarantine, ckpt)
    rows = spark.createDataFrame(COV_1 + COV_2, COVERAGE_SCHEMA)
    got_bad = spark.read.schema(COVERAGE_SCHEMA).parquet(quarantine)
    got_clean = spark.read.schema(COVERAGE_SCHEMA).parquet(clean)
    assert canon(got_bad) == canon(audits.bad_date_rows(rows))
    assert canon(got_clean) == canon(audits.clean_date_rows(rows))
    assert canon(audits.bad_dates(got_bad, "coverage_daily")) == [
        ("coverage_daily", "2025-04-03", 1),
        ("coverage_daily", "20250402 ", 1),
    ]


def test_late_feed_alarms_are_raised_then_completed(spark, tmp_path):
    folder, table, checkpoint = (os.path.join(tmp_path, n) for n in ("log", "table", "checkpoint"))
    at = lambda day, hour: dt.datetime(2025, 4, day, hour, tzinfo=dt.timezone.utc)

    def alarms(rows):
        drop(spark, rows, ARRIVAL_SCHEMA, folder, "feed_arrivals")
        source = feeds.read_stream(spark, os.path.join(folder, "feed_arrivals"), "feed_arrivals")
        feeds.start_late_feed_alarms(source, table, checkpoint)
        return {(r.target_date, r.feed, r.arrived_at is not None) for r in feeds.read_late_feed_alarms(spark, table).collect()}

    first = [("coverage_daily", "20250401", "A", at(1, 9)), ("valuation_daily", "20250401", "A", at(1, 15))]
    assert alarms(first) == set()
    # A row of another day shows that the time has passed.
    assert alarms([("coverage_daily", "20250402", "A", at(2, 9))]) == {("20250401", "rating_daily", False)}
    late = [("rating_daily", "20250401", "A", at(2, 10)), ("rating_daily", "20250402", "A", at(2, 10)), ("valuation_daily", "20250402", "B", at(2, 11))]
    assert alarms(late) == {("20250401", "rating_daily", True)}


def test_day_reports_are_compressed_and_leave_no_shuffle_files(spark, tmp_path):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    rows = {"coverage_daily": COV_1, "valuation_daily": VAL_1, "rating_daily": RAT_1}
    for name, part in rows.items():
        drop(spark, part, SNAPSHOT_SCHEMAS[name], src, name)
    before = shuffled()
    streams = [feeds.read_stream(spark, os.path.join(src, n), n) for n in rows]
    feeds.start_day_reports(*streams, table, str(tmp_path / "ckpt"), compression="gzip")
    assert not shuffled() - before
    for r in feeds.read_day_report_sizes(spark, table).collect():
        folder = os.path.join(table, "reports", f"target_date={r.target_date}")
        assert all(f.endswith(".gz") for f in os.listdir(folder) if f.startswith("part-"))
        assert spark.read.text(folder).count() == r.n_rows + 1
