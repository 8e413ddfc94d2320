"""Registered jobs over the smallest tables: reruns, and reports that must equal each other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelfold.operators.periods import period_dates
from panelfold.plans import jobs
from panelfold.sources.snapshots import day_text
from tests.conftest import tables_dir
from tests.test_outputs import read_document


def rows(df):
    return sorted(map(str, df.collect()))


def test_report_from_panel_equals_direct_report(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    assert rows(jobs.report_from_panel(spark, folder)) == rows(jobs.period_report(spark, folder))


def test_panel_refresh_uses_the_built_panel(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    panel = jobs.build_panel_table(spark, folder)
    n = panel.count()
    day = jobs.refresh_panel_day(spark, folder)
    files = {os.path.dirname(os.path.dirname(f)) for f in day.inputFiles()}
    assert files == {os.path.dirname(os.path.dirname(f)) for f in panel.inputFiles()} and len(files) == 1
    assert spark.read.parquet(files.pop()).count() == n


def test_chosen_days(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    report = jobs.chosen_days_report(spark, folder, ("20250401", "20250430"))
    assert not any(c.endswith("20250402") for c in report.columns) and report.count()
    one = jobs.chosen_days_report(spark, folder, ("20250401",))
    assert rows(one) == rows(jobs.period_report(spark, folder, "20250401"))


def test_links_are_not_read_for_keys(spark, data_root):
    plan = jobs.distinct_entities(spark, tables_dir(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "url_a" not in plan


def test_long_integer_dates_stay_whole(spark):
    df = spark.createDataFrame([(202504011,), (20250401,), (10101,)], "d long")
    found = [r[0] for r in df.select(day_text(F.col("d"), df.schema["d"].dataType)).collect()]
    assert found == ["202504011", "20250401", "00010101"]


def test_malformed_dates_match_as_text(spark):
    periods = spark.sql("SELECT DATE'2024-12-30' AS start_date, DATE'2025-02-01' AS end_date")
    dates = ["20250101", "2025-01-01", "2025", "20241301", "2024", "2", "x", "", "20250201 ", "202412309"]
    df = spark.createDataFrame([(d,) for d in dates], "target_date string")
    found = {r.target_date for r in period_dates(periods, df).collect()}
    assert found == {d for d in dates if "20241230" <= d <= "20250201"}


def test_every_request_is_written(spark, data_root, tmp_path):
    folder = tables_dir(data_root, "sf0.001")
    target = str(tmp_path / "sheets")
    log = {r.request_id: r for r in jobs.export_requested_reports(spark, folder, target).collect()}
    written = {i for i, r in log.items() if r.status == "written"}
    assert written and {int(d.split("=")[1]) for d in os.listdir(target + "-requests") if "=" in d} == written
    for sheet in jobs.latest_request_per_sheet(spark, folder).collect():
        copies = [spark.read.text(p).count() for p in (f"{target}/sheet={sheet.sheet}", f"{target}-requests/request={sheet.request_id}")]
        assert copies[0] == copies[1] == log[sheet.request_id].n_rows + 1


def test_day_without_rows_keeps_columns_and_target(spark, data_root, tmp_path):
    folder, target = tables_dir(data_root, "sf0.001"), str(tmp_path / "day")
    full = jobs.export_day_report(spark, folder, "20250407", target)
    before = read_document(target)
    empty = jobs.export_day_report(spark, folder, "19990101", target)
    assert len(empty.columns) == len(full.columns) == 27 and empty.count() == 0
    assert read_document(target) == before and len(before) == full.count() + 1


def test_long_text_is_one_document(spark, data_root, tmp_path):
    target = str(tmp_path / "long")
    text = jobs.export_long_text(spark, tables_dir(data_root, "sf0.001"), target=target)
    assert read_document(target) == [text.columns] + [list(r) for r in text.collect()]
