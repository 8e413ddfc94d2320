"""Ready-to-run jobs over a folder of snapshot tables.

Each job takes a Spark session and the folder holding the tables as
``<name>.parquet`` (``coverage_daily``, ``valuation_daily``,
``rating_daily``, ``report_requests``), reads what it needs and returns its
result as a DataFrame.  Keyword arguments set the period or day and the
target; the defaults are the April 2025 period and its days.  Jobs that
write and are given no target write under the session's output folder (see
:func:`panelfold.sources.sinks.output_root`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfold.operators import audits
from panelfold.operators.enrich import enrich, long_frame, period_long_frame, project_long, sector_frame
from panelfold.operators.latest import attach_latest, latest_per_key
from panelfold.operators.layout import render_text, sort_report
from panelfold.operators.periods import available_dates as _available_dates
from panelfold.operators.periods import collect_dates, filter_dates, filter_period, period_bounds
from panelfold.operators.reshape import distinct_entities as _distinct_entities
from panelfold.operators.reshape import label_metrics as _label_metrics
from panelfold.operators.reshape import merge_slices as _merge_slices
from panelfold.operators.reshape import pivot_cells
from panelfold.operators.reshape import snapshot_slice as _snapshot_slice
from panelfold.plans import cleaning, figures, panel, requests, restore, sheets
from panelfold.plans.report import Report, build_report, export_period_report as _export_period_report
from panelfold.plans.report import export_period_reports, period_name, period_reports, reshape_report
from panelfold.sources.sinks import checkpoint_dir, csv_field_sql, fresh_staging, job_target, passing_staging, write_csv_lines
from panelfold.sources.snapshots import load_snapshots, read_arrivals, read_requests, read_snapshots, table_path
from panelfold.spec import DATE, LINKS, METRICS, STANDARD_REPORT
from panelfold.functions.dates import is_valid_day
from panelfold.functions.text import q, sql_text
from panelfold.streaming import feeds

APRIL = "20250401-0430"
MONTH_ENDS = ("20250131", "20250228", "20250331", "20250430")
ENTITY = ["code", "name", "sector"]
SOURCES = ("coverage_daily", "valuation_daily", "rating_daily")


def _load(spark: SparkSession, tables_dir: str):
    return load_snapshots(spark, tables_dir)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, "report_requests"))


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_arrivals(spark, table_path(tables_dir, "feed_arrivals"))


def _in_period(period: str, *frames: DataFrame) -> list[DataFrame]:
    low, high = period_bounds(period)
    return [filter_period(df, low, high) for df in frames]


def _file_glob(path: str) -> str:
    # A file source streams a folder or a glob; a glob naming just this file.
    return path[:-1] + "[" + path[-1] + "]"


# Reading.


def read_coverage_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coverage spine with its declared schema."""
    return read_snapshots(spark, table_path(tables_dir, "coverage_daily"), "coverage_daily")


def read_valuation_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valuation snapshots with their declared schema."""
    return read_snapshots(spark, table_path(tables_dir, "valuation_daily"), "valuation_daily")


def read_rating_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating snapshots with their declared schema."""
    return read_snapshots(spark, table_path(tables_dir, "rating_daily"), "rating_daily")


# Audits.


def audit_duplicate_keys(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Snapshot keys stored more than once, per table, written as a table for the feed owners."""
    frames = dict(zip(SOURCES, _load(spark, tables_dir)))
    found = None
    for name, df in frames.items():
        part = audits.duplicate_keys(df, name)
        found = part if found is None else found.unionByName(part)
    target = target or job_target(spark, tables_dir, "audit_duplicate_keys")
    found.write.mode("overwrite").parquet(target)
    return spark.read.schema(found.schema).parquet(target)


def audit_bad_dates(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Invalid date values per table with their row counts; the rows go to a quarantine table per table."""
    target = target or job_target(spark, tables_dir, "audit_bad_dates")
    out = None
    for name, df in zip(SOURCES, _load(spark, tables_dir)):
        path = os.path.join(target, name)
        audits.bad_date_rows(df).write.mode("overwrite").parquet(path)
        part = audits.bad_dates(spark.read.schema(df.schema).parquet(path), name)
        out = part if out is None else out.unionByName(part)
    return out


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and snapshot day: when rows for that day last arrived, to spot late feeds."""
    return audits.feed_freshness(_arrivals(spark, tables_dir))


def clean_snapshots(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes cleaned copies of the snapshot tables; counts stored, repaired and clean rows per table and day.

    ``<target>/clean`` is itself a tables folder that the report jobs can read.
    """
    target = target or job_target(spark, tables_dir, "clean_snapshots")
    return cleaning.clean_snapshots(dict(zip(SOURCES, _load(spark, tables_dir))), target)


def unmatched_side_rows(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Valuation and rating rows of a period that no coverage row picks up."""
    cov, val, rat = _in_period(period, *_load(spark, tables_dir))
    return audits.unmatched_side_rows(cov, val, "valuation_daily").unionByName(
        audits.unmatched_side_rows(cov, rat, "rating_daily")
    )


def missing_side_rows(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Covered security-days of a period lacking a valuation or a rating row."""
    return audits.missing_side_rows(*_in_period(period, *_load(spark, tables_dir)))


def daily_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spine day: covered codes and how many of them each feed delivered."""
    return audits.daily_feed_coverage(*_load(spark, tables_dir))


def split_entities(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Codes that a period's report splits over several rows, with why."""
    cov, val, _ = _load(spark, tables_dir)
    cov, val = _in_period(period, cov, val)
    return audits.split_codes(_distinct_entities(sector_frame(cov, val)))


def name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's company names over the whole spine, with first and last day and day count."""
    cov, _, _ = _load(spark, tables_dir)
    return audits.value_history(cov, "code", "name")


def sector_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's sectors over the valuation feed, with first and last day and day count."""
    _, val, _ = _load(spark, tables_dir)
    return audits.value_history(val, "code", "sector")


def uncovered_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed securities with valuation rows that never appear in the coverage spine."""
    cov, val, _ = _load(spark, tables_dir)
    return audits.uncovered_codes(val, cov)


def stale_links(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Codes of a period whose newest covered day is older than the period's newest day."""
    cov, _, _ = _load(spark, tables_dir)
    (cov,) = _in_period(period, cov)
    return audits.stale_codes(cov)


def report_fanout_keys(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Report keys that repeated snapshot rows multiply into several report rows."""
    cov, val, rat = _in_period(period, *_load(spark, tables_dir))
    counts = requests.key_day_counts(cov, val, rat)
    per_key = counts.groupBy(*ENTITY).agg(requests.exact_product("_n").alias("_p"))
    return per_key.where(F.col("_p").isNull() | (F.col("_p") > 1)).select(
        *ENTITY, F.col("_p").try_cast("long").alias("n_rows")
    )


# Periods and requests.


def resolve_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report request's period as inclusive start and end days (NULL when invalid)."""
    return requests.resolve_periods(_requests(spark, tables_dir))


def available_dates(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Spine days of a period, oldest first."""
    cov, _, _ = _load(spark, tables_dir)
    low, high = period_bounds(period)
    return _available_dates(cov, low, high)


def available_dates_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: how many spine days its period selects, and the first and last."""
    cov, _, _ = _load(spark, tables_dir)
    return requests.available_dates_per_request(_requests(spark, tables_dir), cov)


def report_size_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: dates, columns and rows of its report, computed without building it."""
    checkpoint_dir(spark)
    return requests.report_size_per_request(_requests(spark, tables_dir), *_load(spark, tables_dir))


def estimate_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct requested period with data: estimated entity rows of its report."""
    cov, val, _ = _load(spark, tables_dir)
    return requests.estimate_report_rows(_requests(spark, tables_dir), cov, val)


def latest_request_per_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target sheet: the request whose report it finally holds."""
    cov, _, _ = _load(spark, tables_dir)
    return requests.latest_request_per_sheet(_requests(spark, tables_dir), cov).select(
        "sheet", "request_id", "period"
    )


# The long frame and its pieces.


def build_long_frame(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Every covered security-day of a period with its valuation and rating figures."""
    low, high = period_bounds(period)
    return period_long_frame(*_load(spark, tables_dir), low, high)


VALUATION_LONG = ["target_date", "code", "name", "sector", "price", "per", "yield_rate", "pbr", "roe_n",
                  "earning_yield", *LINKS]


def enrich_valuation(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Covered security-days of a period with their valuation rows only (sector and six figures)."""
    cov, val, _ = _load(spark, tables_dir)
    cov, val = _in_period(period, cov, val)
    return project_long(enrich(cov, [val]), VALUATION_LONG)


def pivot_snapshots(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """A period's side-by-side report with typed metric cells (doubles and integers, NULL when missing)."""
    low, high = period_bounds(period)
    return build_report(*_load(spark, tables_dir), low, high, as_text=False).frame


def _day_long(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    return period_long_frame(*_load(spark, tables_dir), day, day)


def snapshot_slice(spark: SparkSession, tables_dir: str, day: str = "20250401") -> DataFrame:
    """One day of the long frame: entity keys and the twenty metrics."""
    return _snapshot_slice(_day_long(spark, tables_dir, day), day, ENTITY, METRICS)


def label_metrics(spark: SparkSession, tables_dir: str, day: str = "20250401") -> DataFrame:
    """One day's metrics named as report blocks, ``{metric}_{day}``."""
    return _label_metrics(snapshot_slice(spark, tables_dir, day), day, METRICS)


def merge_slices(
    spark: SparkSession, tables_dir: str, newer: str = "20250402", older: str = "20250401"
) -> DataFrame:
    """Two labelled days side by side on the entity key, newer day first."""
    slices = [label_metrics(spark, tables_dir, d) for d in (newer, older)]
    return _merge_slices(slices[0], slices[1:], ENTITY)


def distinct_entities(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """The distinct entity keys that become a period's report rows."""
    cov, val, _ = _load(spark, tables_dir)
    return _distinct_entities(sector_frame(*_in_period(period, cov, val)))


def _latest_links(cov: DataFrame) -> DataFrame:
    links = latest_per_key(cov, "code", ["url_a", "url_b", "url_c"])
    return links.withColumnsRenamed(dict(zip(["url_a", "url_b", "url_c"], LINKS)))


def latest_links(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Each covered code's links from its newest day in a period."""
    cov, _, _ = _load(spark, tables_dir)
    return _latest_links(*_in_period(period, cov))


def entity_links(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Every entity key of a period with its code's latest links."""
    cov, val, _ = _load(spark, tables_dir)
    cov, val = _in_period(period, cov, val)
    return attach_latest(_distinct_entities(sector_frame(cov, val)), _latest_links(cov), "code")


def pivot_price_history(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """Each security's share price side by side per covered day of a period, newest first."""
    cov, val, _ = _load(spark, tables_dir)
    cov, val = _in_period(period, cov, val)
    low, high = period_bounds(period)
    dates = [r[0] for r in _available_dates(cov, low, high, descending=True).collect()]
    long = enrich(cov, [val.select(DATE, "code", "sector", "price")])
    cells = pivot_cells(long.select(DATE, *ENTITY, "price"), ENTITY, ["price"], DATE)
    prices = ", ".join(
        f"named_struct('target_date', {sql_text(d)}, 'price', _cells[{sql_text(d)}].price)" for d in dates
    )
    typed = f"CAST(array({prices}) AS ARRAY<STRUCT<target_date: STRING, price: DOUBLE>>)"
    return cells.selectExpr(*[q(k) for k in ENTITY], f"{typed} AS prices")


def latest_snapshot_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every covered code as of its newest day, with its valuation and rating figures."""
    cov, val, rat = _load(spark, tables_dir)
    newest = cov.groupBy("code").agg(F.max(DATE).alias("_last"))
    cond = cov["code"].eqNullSafe(newest["code"]) & (cov[DATE] == newest["_last"])
    picked = cov.join(newest, cond, "left_semi")
    return long_frame(picked, val, rat)


# Reports.


def period_report(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """The side-by-side report of a period as spreadsheet-ready text, without writing it."""
    low, high = period_bounds(period)
    return build_report(*_load(spark, tables_dir), low, high).frame


def chosen_days_report(spark: SparkSession, tables_dir: str, days: tuple[str, ...] = MONTH_ENDS) -> DataFrame:
    """The side-by-side report of chosen days, which needn't follow each other."""
    tables = [filter_dates(df, list(days)) for df in _load(spark, tables_dir)]
    return build_report(*tables, min(days), max(days)).frame


def report_from_panel(spark: SparkSession, tables_dir: str, period: str = APRIL) -> DataFrame:
    """A period's report read from the panel table, which is brought up to date first."""
    low, high = period_bounds(period)
    rows = filter_period(build_panel_table(spark, tables_dir), low, high)
    return reshape_report(rows, collect_dates(rows, low, high))


def _export_period(spark: SparkSession, tables_dir: str, period: str, target: str) -> Report:
    period_bounds(period)  # an invalid period is an error before anything is read
    staging = fresh_staging(spark)
    report, _ = _export_period_report(*_load(spark, tables_dir), period, target, staging=staging)
    return report


def export_period_report(
    spark: SparkSession, tables_dir: str, period: str = APRIL, target: str | None = None
) -> DataFrame:
    """Builds a period's report, replaces ``target`` with it and returns the report rows."""
    target = target or job_target(spark, tables_dir, "export_period_report")
    return _export_period(spark, tables_dir, period, target).frame


def export_day_report(
    spark: SparkSession, tables_dir: str, day: str = "20250407", target: str | None = None
) -> DataFrame:
    """Builds and writes the one-day report of a snapshot day.

    A day without covered rows writes nothing and returns the report's columns without rows.
    """
    report = _export_period(spark, tables_dir, day, target or job_target(spark, tables_dir, "export_day_report"))
    return report.frame if report.dates else reshape_report(_day_long(spark, tables_dir, day), [day])


def export_long_text(
    spark: SparkSession, tables_dir: str, period: str = APRIL, target: str | None = None
) -> DataFrame:
    """Writes a period's long frame as one spreadsheet-ready CSV document; returns the written rows.

    A period without covered rows writes nothing.
    """
    low, high = period_bounds(period)
    order = [DATE, *ENTITY]
    staging = fresh_staging(spark)
    text = render_text(period_long_frame(*_load(spark, tables_dir), low, high), empty_missing=False)
    text.write.parquet(staging)
    text = spark.read.schema(text.schema).parquet(staging)
    if not text.isEmpty():
        line = "concat_ws(',', " + ", ".join(csv_field_sql(q(c)) for c in text.columns) + ") AS _line"
        target = target or job_target(spark, tables_dir, "export_long_text")
        write_csv_lines(text, target, text.columns, order, lambda rows: rows.selectExpr(line))
    return sort_report(text, order).selectExpr(*[f"coalesce({q(c)}, '') AS {q(c)}" for c in text.columns])


def _month_periods(cov: DataFrame) -> DataFrame:
    months = cov.where(is_valid_day(F.col(DATE))).select(F.substring(DATE, 1, 6).alias("month")).distinct()
    start = F.to_date(F.concat("month", F.lit("01")), "yyyyMMdd")
    return months.select("month", start.alias("start_date"), F.last_day(start).alias("end_date"))


def export_monthly_reports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes one text report per calendar month with covered days; lists what was written.

    All months are built in one pass (see
    :func:`panelfold.plans.report.period_reports`) and written in one job:
    each month's report replaces its own folder, ``<target>/month=<yyyyMM>``.
    """
    cov, val, rat = _load(spark, tables_dir)
    target = target or job_target(spark, tables_dir, "export_monthly_reports")
    months = _month_periods(cov)
    with passing_staging(spark) as staging:
        built = period_reports(cov, val, rat, months, staging)
        written = export_period_reports(built, target, months.select(period_name().alias("_period"), "month"), "month")
    return written.withColumn("n_columns", STANDARD_REPORT.fixed_width + len(METRICS) * F.col("n_dates"))


def import_report_sheets(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the monthly reports and reads their sheets back into one typed long table."""
    target = target or job_target(spark, tables_dir, "import_report_sheets")
    checkpoint_dir(spark)
    export_monthly_reports(spark, tables_dir, target)
    return sheets.read_sheets(spark, target, "month")


def export_requested_reports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes every requested report and logs the outcomes; each sheet is left with its latest report.

    Each sheet is the folder ``<target>/sheet=<sheet>``.
    """
    cov, val, rat = _load(spark, tables_dir)
    reqs = _requests(spark, tables_dir)
    target = target or job_target(spark, tables_dir, "export_requested_reports")
    with passing_staging(spark) as staging:
        return requests.serve_requests(reqs, cov, val, rat, target, staging)


def refresh_stale_sheets(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuilds the sheets of :func:`export_requested_reports` that miss rows which arrived after their request."""
    target = target or job_target(spark, tables_dir, "export_requested_reports")
    tables = _load(spark, tables_dir)
    with passing_staging(spark) as staging:
        return requests.refresh_stale_sheets(
            _requests(spark, tables_dir), *tables, _arrivals(spark, tables_dir), target, staging
        )


def restore_requested_reports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuilds every requested report as it stood when it was requested, as ``<target>/request=<id>``; logs the outcomes."""
    target = target or job_target(spark, tables_dir, "restore_requested_reports")
    checkpoint_dir(spark)
    tables = _load(spark, tables_dir)
    with passing_staging(spark) as staging:
        return restore.restore_requests(
            _requests(spark, tables_dir), *tables, _arrivals(spark, tables_dir), target, staging
        )


# The panel table.


def build_panel_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the long frame of every covered day as a table partitioned by day."""
    return panel.build_panel_table(*_load(spark, tables_dir), target or job_target(spark, tables_dir, "panel"))


def refresh_panel_day(
    spark: SparkSession, tables_dir: str, day: str = "20250407", target: str | None = None
) -> DataFrame:
    """Rebuilds one day of the panel table from the current snapshots."""
    return panel.refresh_panel_day(*_load(spark, tables_dir), day, target or job_target(spark, tables_dir, "panel"))


def catch_up_panel(
    spark: SparkSession, tables_dir: str, since: str = "2025-06-01 00:00:00 UTC", target: str | None = None
) -> DataFrame:
    """Rebuilds the panel days for which rows arrived since its last build; lists them."""
    target = target or job_target(spark, tables_dir, "panel")
    checkpoint_dir(spark)
    return panel.catch_up_panel(*_load(spark, tables_dir), _arrivals(spark, tables_dir), since, target)


def panel_revisions(
    spark: SparkSession, tables_dir: str, since: str = "2025-06-01 00:00:00 UTC", before: str = "20250601"
) -> DataFrame:
    """Panel figures of days below ``before`` that rows stored since the panel's last build filled in or contradicted."""
    return restore.panel_revisions(*_load(spark, tables_dir), _arrivals(spark, tables_dir), since, before)


# Stored figures.


def audit_suspect_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored figures more than twice, or less than half, what is usual for their code on the days around them."""
    _, val, rat = _load(spark, tables_dir)
    return figures.suspect_figures(val, rat)


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's price history in segments of one level, to show which days compare."""
    return figures.price_level_shifts(read_valuation_snapshots(spark, tables_dir))


def sector_ranges_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual range of each valuation ratio per sector for every requested period."""
    checkpoint_dir(spark)
    return figures.sector_ranges(_requests(spark, tables_dir), read_valuation_snapshots(spark, tables_dir))


# Streams.


def stream_latest_links(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Streams the coverage spine into a table of each code's newest links, then reads it."""
    root = target or job_target(spark, tables_dir, "stream_latest_links")
    source = feeds.read_stream(spark, _file_glob(table_path(tables_dir, "coverage_daily")), "coverage_daily")
    table = os.path.join(root, "table")
    feeds.start_latest_links(source, table, os.path.join(root, "checkpoint"))
    return feeds.read_latest_links(spark, table)


def stream_late_feed_alarms(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Streams the delivery log into alarms for covered days whose valuation or rating rows stay away, then reads them."""
    root = target or job_target(spark, tables_dir, "stream_late_feed_alarms")
    source = feeds.read_stream(spark, _file_glob(table_path(tables_dir, "feed_arrivals")), "feed_arrivals")
    table = os.path.join(root, "table")
    feeds.start_late_feed_alarms(source, table, os.path.join(root, "checkpoint"))
    return feeds.read_late_feed_alarms(spark, table)


def stream_daily_feed_coverage(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Streams the three feeds into per-day coverage counts, then reads them."""
    root = target or job_target(spark, tables_dir, "stream_daily_feed_coverage")
    streams = [feeds.read_stream(spark, _file_glob(table_path(tables_dir, n)), n) for n in SOURCES]
    table = os.path.join(root, "table")
    feeds.start_feed_coverage(*streams, table, os.path.join(root, "checkpoint"))
    return feeds.read_feed_coverage(spark, table)


def stream_day_reports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Streams the three feeds into one report per covered day; lists the days with their report's rows."""
    root = target or job_target(spark, tables_dir, "stream_day_reports")
    checkpoint_dir(spark)
    streams = [feeds.read_stream(spark, _file_glob(table_path(tables_dir, n)), n) for n in SOURCES]
    table = os.path.join(root, "table")
    feeds.start_day_reports(*streams, table, os.path.join(root, "checkpoint"), compression="gzip")
    return feeds.read_day_report_sizes(spark, table)


def stream_quarantine_bad_dates(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Streams each feed into a clean table and a quarantine of invalid-date rows; counts the quarantine."""
    root = target or job_target(spark, tables_dir, "stream_quarantine_bad_dates")
    out = None
    for name in SOURCES:
        source = feeds.read_stream(spark, _file_glob(table_path(tables_dir, name)), name)
        quarantine = os.path.join(root, "quarantine", name)
        feeds.start_quarantine(
            source, os.path.join(root, "clean", name), quarantine, os.path.join(root, "checkpoint", name)
        )
        part = audits.bad_dates(spark.read.schema(source.schema).parquet(quarantine), name)
        out = part if out is None else out.unionByName(part)
    return out
