"""Keeping feed-derived tables current while snapshot rows stream in.

Snapshot rows arrive as files in a folder (or any file-source glob); rows may
come late and in any order.  Each job is a Structured Streaming query with a
checkpoint, so a restart resumes where it stopped.  Results land in plain
Parquet tables written in a way that a replayed micro-batch rewrites
identically:

* rows of one micro-batch go to partitions named after its batch id and are
  overwritten as a unit (dynamic partition overwrite), so replaying a batch
  after a failure cannot count twice;
* result tables hold the current value per key and can be read as they are.

Nothing is ever collected to the driver but the few day values a batch
touched.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelfold.operators.audits import bad_date_rows, clean_date_rows
from panelfold.plans.report import export_period_reports, staged_reports
from panelfold.sources.sinks import passing_staging, setting
from panelfold.spec import ARRIVAL_SCHEMA, CODE, DATE, LINKS, SNAPSHOT_SCHEMAS

BATCH = "_batch"
BUCKET = "_bucket"
DAY_BUCKETS = 128


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of a snapshot table, or of the delivery log, with the declared schema."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA if table == "feed_arrivals" else SNAPSHOT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _day_bucket() -> Column:
    return F.pmod(F.xxhash64(F.col(DATE)), F.lit(DAY_BUCKETS)).cast("int")


def _store_batch(batch: DataFrame, path: str, batch_id: int, schema: T.StructType | str) -> DataFrame | None:
    """Stores a micro-batch and returns all rows stored so far for the days in it (None when it is empty).

    The batch is evaluated once, for the write; everything after reads the files.
    """
    spark = batch.sparkSession
    (
        batch.withColumns({BUCKET: _day_bucket(), BATCH: F.lit(batch_id).cast("long")})
        .repartition(F.col(BUCKET))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET, BATCH)
        .parquet(path)
    )
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = T.StructType([*fields.fields, T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH, T.LongType())])
    # Batches after this one can only be there when a batch is run again; they will follow again.
    stored = spark.read.schema(fields).parquet(path).where(F.col(BATCH) <= batch_id)
    now = stored.where(F.col(BATCH) == batch_id)
    touched = [r[0] for r in now.select(BUCKET).distinct().collect()]
    if not touched:
        return None
    return stored.where(F.col(BUCKET).isin(touched)).join(now.select(DATE).distinct(), DATE, "left_semi")


def _replace_days(rows: DataFrame, path: str) -> None:
    rows.repartition(F.col(DATE)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        DATE
    ).parquet(path)


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# Newest links per code.


def start_latest_links(
    coverage: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keeps each code's newest links in ``table``, one row per code, as coverage rows stream in.

    The per-code maximum of ``(target_date, links)`` is state of a streaming
    aggregation, so a late row for an older date never wins over a newer one.
    Each micro-batch replaces the table, which grows with the codes and not
    with the rows that came in.
    """
    newest = F.max(F.struct(DATE, "url_a", "url_b", "url_c")).alias("_m")
    agg = coverage.groupBy(CODE).agg(newest).select(
        CODE,
        F.col("_m.target_date").alias(DATE),
        *[F.col(f"_m.url_{s}").alias(link) for s, link in zip("abc", LINKS)],
    )
    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(table))
    )
    query = query.trigger(availableNow=True) if once else query
    return _run(query.start(), once)


def read_latest_links(spark: SparkSession, table: str) -> DataFrame:
    """The newest links per code from a table kept by :func:`start_latest_links`."""
    fields = ", ".join(f"{c} string" for c in [CODE, DATE, *LINKS])
    return spark.read.schema(fields).parquet(table)


# Alarms for late side feeds.

SIDE_FEEDS = ("valuation_daily", "rating_daily")


def start_late_feed_alarms(arrivals: DataFrame, table: str, checkpoint: str, once: bool = True, hours: int = 6) -> StreamingQuery:
    """Keeps in ``table`` an alarm for each covered day and side feed without a row ``hours`` after the day's first coverage row.

    Time is the latest arrival seen, so an alarm is raised by whatever comes
    after it is due, and is completed with ``arrived_at`` when the feed's
    first row for the day follows.  The state holds the first arrival per
    feed and day.  Each micro-batch replaces the table, so a restart neither
    loses nor doubles alarms, and an alarm goes again if a row that was in
    time is logged late.
    """
    first = arrivals.groupBy("feed", DATE).agg(F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last"))

    def of(feed: str) -> Column:
        return F.min(F.when(F.col("feed") == feed, F.col("_first")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        side = F.array(*[F.struct(F.lit(f).alias("feed"), of(f).alias("arrived_at")) for f in SIDE_FEEDS])
        days = batch.groupBy(DATE).agg(of("coverage_daily").alias("_covered"), side.alias("_sides"), F.max("_last").alias("_last"))
        now = F.max("_last").over(Window.partitionBy())  # one row per day
        due = days.withColumns({"_now": now, "due_at": F.col("_covered") + F.make_dt_interval(hours=F.lit(hours))})
        alarms = due.where("_now > due_at").select(DATE, "due_at", F.inline("_sides"))
        late = alarms.where("arrived_at IS NULL OR arrived_at > due_at")
        late.select(DATE, "feed", "due_at", "arrived_at").write.mode("overwrite").parquet(table)

    query = first.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    query = query.trigger(availableNow=True) if once else query
    return _run(query.start(), once)


def read_late_feed_alarms(spark: SparkSession, table: str) -> DataFrame:
    """The alarms from a table kept by :func:`start_late_feed_alarms`."""
    return spark.read.schema("target_date string, feed string, due_at timestamp, arrived_at timestamp").parquet(table)


# Per-day feed coverage.


def _presence_rows(coverage: DataFrame, valuation: DataFrame, ratings: DataFrame) -> DataFrame:
    flags = ["covered", "has_valuation", "has_rating"]

    def tag(df: DataFrame, flag: str, keep_null: bool) -> DataFrame:
        rows = df if keep_null else df.where(F.col(CODE).isNotNull())
        return rows.select(DATE, CODE, *[F.lit(f == flag).alias(f) for f in flags])

    return tag(coverage, "covered", True).unionByName(tag(valuation, "has_valuation", False)).unionByName(
        tag(ratings, "has_rating", False)
    )


def _count_days(presence: DataFrame) -> DataFrame:
    current = presence.groupBy(DATE, CODE).agg(
        F.max("covered").alias("covered"), F.max("has_valuation").alias("v"), F.max("has_rating").alias("r")
    )
    real = F.col(CODE).isNotNull()
    return (
        current.where("covered")
        .groupBy(DATE)
        .agg(
            F.count(F.when(real, F.lit(1))).alias("spine_codes"),
            F.count(F.when(real & F.col("v"), F.lit(1))).alias("with_valuation"),
            F.count(F.when(real & F.col("r"), F.lit(1))).alias("with_rating"),
        )
    )


def start_feed_coverage(
    coverage: DataFrame, valuation: DataFrame, ratings: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keeps per-day feed counts in ``table`` as the three feeds stream in.

    A streaming aggregation keeps, per ``(target_date, code)``, which feeds
    have delivered it, so a side row arriving before its spine row still
    counts once the spine row comes.  Each micro-batch appends the keys it
    changed to ``table/presence`` (partitioned by a hash bucket of the day)
    and recounts only the days it touched, reading only their buckets.  Each
    day's counts are a partition of ``table/counts``, replaced whole, so that
    table holds one row per day.
    """
    presence_path = os.path.join(table, "presence")
    counts_path = os.path.join(table, "counts")
    keyed = _presence_rows(coverage, valuation, ratings).groupBy(DATE, CODE).agg(
        F.max("covered").alias("covered"),
        F.max("has_valuation").alias("has_valuation"),
        F.max("has_rating").alias("has_rating"),
    )
    fields = f"{DATE} string, {CODE} string, covered boolean, has_valuation boolean, has_rating boolean"

    def process(batch: DataFrame, batch_id: int) -> None:
        presence = _store_batch(batch, presence_path, batch_id, fields)
        if presence is not None:
            _replace_days(_count_days(presence), counts_path)

    query = (
        keyed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(process)
    )
    query = query.trigger(availableNow=True) if once else query
    return _run(query.start(), once)


def read_feed_coverage(spark: SparkSession, table: str) -> DataFrame:
    """The per-day counts from a table kept by :func:`start_feed_coverage`."""
    columns = ["spine_codes", "with_valuation", "with_rating"]
    fields = ", ".join([f"{DATE} string", *[f"{c} long" for c in columns]])
    return spark.read.schema(fields).parquet(os.path.join(table, "counts")).select(DATE, *columns)


# One-day reports.


def start_day_reports(
    coverage: DataFrame, valuation: DataFrame, ratings: DataFrame, table: str, checkpoint: str, once: bool = True,
    compression: str = "none",
) -> StreamingQuery:
    """Keeps every covered day's one-day report as the three feeds stream in.

    Each micro-batch stores its rows under ``table/rows`` and rebuilds the
    reports of just the days it touched from all rows stored for them, so late
    rows correct a report whatever order they come in.  A day's report is the
    CSV document ``table/reports/target_date=<day>``, replaced whole, and its
    row count is kept in ``table/counts``.  ``compression`` is that of the
    reports' text files.  Each step's shuffle files go when it ends.
    """
    feeds = {"coverage_daily": coverage, "valuation_daily": valuation, "rating_daily": ratings}
    rows = None
    for name, feed in feeds.items():
        part = feed.withColumn("_feed", F.lit(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    schema = rows.schema

    def process(batch: DataFrame, batch_id: int) -> None:
        with setting(batch.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            replace_reports(batch, batch_id)

    def replace_reports(batch: DataFrame, batch_id: int) -> None:
        stored = _store_batch(batch, os.path.join(table, "rows"), batch_id, schema)
        if stored is None:
            return
        spark = batch.sparkSession
        tables = [
            stored.where(F.col("_feed") == name).select(*SNAPSHOT_SCHEMAS[name].fieldNames()) for name in feeds
        ]
        days = tables[0].where(F.col(DATE).isNotNull()).select(F.col(DATE).alias("_period"), DATE).distinct()
        with passing_staging(spark) as staging:
            built = staged_reports(*tables, days, staging)
            written = export_period_reports(built, os.path.join(table, "reports"), days, DATE, compression)
        if not written.isEmpty():
            _replace_days(written.select(DATE, "n_rows"), os.path.join(table, "counts"))

    query = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    query = query.trigger(availableNow=True) if once else query
    return _run(query.start(), once)


def read_day_report_sizes(spark: SparkSession, table: str) -> DataFrame:
    """Rows of each day's report from a table kept by :func:`start_day_reports`."""
    return spark.read.schema(f"{DATE} string, n_rows long").parquet(os.path.join(table, "counts")).select(DATE, "n_rows")


# Quarantine of rows with invalid dates.


def start_quarantine(
    rows: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str, once: bool = True
) -> list[StreamingQuery]:
    """Splits streamed rows into a clean table and a quarantine table of rows with invalid dates.

    Both are file sinks, whose commit log makes each row land exactly once
    even across restarts.  Rows are passed on unchanged.
    """
    queries = []
    for name, part, path in (
        ("clean", clean_date_rows(rows), clean_table),
        ("quarantine", bad_date_rows(rows), quarantine_table),
    ):
        q = part.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint, name))
        q = q.trigger(availableNow=True) if once else q
        queries.append(q.start(path))
    for q in queries:
        _run(q, once)
    return queries
