"""The panel table: the joined long frame of every covered day, partitioned by day.

Reports over any period can read the panel instead of joining the three
feeds again, and a day can be rebuilt alone when its snapshots change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfold.operators.enrich import LONG_COLUMNS, long_frame
from panelfold.operators.periods import broadcast_if_small
from panelfold.spec import CODE, DATE


def panel_schema(long: DataFrame) -> T.StructType:
    """Schema of the panel table as Spark reads it back (the day column kept as text)."""
    return T.StructType([long.schema[c] for c in LONG_COLUMNS])


def _layout(long: DataFrame) -> DataFrame:
    # Range partitioning by day then code gives each task a run of days and
    # codes, so every day is written as a few large files even when one day
    # is much bigger than the rest.
    return long.repartitionByRange(F.col(DATE), F.col(CODE))


def build_panel_table(spine: DataFrame, valuation: DataFrame, ratings: DataFrame, target: str) -> DataFrame:
    """Writes the long frame of all spine rows to ``target``, partitioned by ``target_date``, and reads it back.

    Malformed dates stay as stored and form their own partitions.  The
    target is replaced whole, so a rerun gives the same table.
    """
    long = long_frame(spine, valuation, ratings)
    _layout(long).write.mode("overwrite").partitionBy(DATE).parquet(target)
    return read_panel(spine.sparkSession, target, panel_schema(long))


def read_panel(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The panel table at ``target`` with its columns in long-frame order."""
    return spark.read.schema(schema).parquet(target).select(*LONG_COLUMNS)


def refresh_panel_day(
    spine: DataFrame, valuation: DataFrame, ratings: DataFrame, day: str, target: str
) -> DataFrame:
    """Rebuilds one day of the panel at ``target`` from the current snapshots; returns that day's rows.

    Only the day's partition is replaced (dynamic partition overwrite); other
    days are untouched.  A day without spine rows writes nothing and leaves
    the panel as it was.  Rerunning gives the same panel.
    """

    def one_day(df: DataFrame) -> DataFrame:
        return df.where(F.col(DATE) == F.lit(day))

    long = long_frame(one_day(spine), one_day(valuation), one_day(ratings))
    if one_day(spine).isEmpty():
        return long
    (
        _layout(long)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE)
        .parquet(target)
    )
    return read_panel(spine.sparkSession, target, panel_schema(long)).where(F.col(DATE) == F.lit(day))


def catch_up_panel(
    spine: DataFrame, valuation: DataFrame, ratings: DataFrame, arrivals: DataFrame, since: str, target: str
) -> DataFrame:
    """Rebuilds the days of the panel at ``target`` for which any feed stored rows at or after ``since``.

    ``since`` is the time of the panel's last build, with its zone.  Returns
    per such day ``n_arrived``, the rows stored since then, and ``n_rows``,
    its panel rows now (0 when the spine lacks the day).  Only these days'
    partitions are replaced, so a rerun gives the same panel.
    """
    spark = spine.sparkSession
    days = (
        arrivals.where(F.col("arrived_at") >= F.lit(since).cast("timestamp"))
        .groupBy(DATE)
        .agg(F.count(F.lit(1)).alias("n_arrived"))
        .checkpoint()
    )
    # The days are few however large the log is; sent to the scans, they keep all other rows from being shuffled.
    listed = broadcast_if_small(days.select(DATE))
    changed = [df.join(listed, DATE, "left_semi") for df in (spine, valuation, ratings)]
    long = long_frame(*changed)
    covered = broadcast_if_small(changed[0].select(DATE).distinct().checkpoint())
    if not covered.isEmpty():
        _layout(long).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(target)
        stored = read_panel(spark, target, panel_schema(long)).join(covered, DATE, "left_semi")
    else:
        stored = long
    counts = stored.groupBy(DATE).agg(F.count(F.lit(1)).alias("n_rows"))
    return days.join(counts, DATE, "left").select(DATE, "n_arrived", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
