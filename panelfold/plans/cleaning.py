"""Cleaned copies of the snapshot tables.

A misformatted date drops a row out of its day, which blanks report cells, and
an exact repeat multiplies report rows.  Cleaning repairs the dates that can
be read, keeps one of each set of equal rows and sets the other rows aside.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfold.functions.dates import repair_day
from panelfold.sources.snapshots import table_path
from panelfold.spec import DATE


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows with a readable date, written as ``yyyyMMdd``, each distinct row once (NULL and NaN equal themselves)."""
    return df.withColumn(DATE, repair_day(F.col(DATE))).where(F.col(DATE).isNotNull()).distinct()


def clean_snapshots(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Writes each table's clean rows and its unreadable rows; returns counts per table and day.

    Clean rows go to ``<target>/clean/<name>.parquet`` and rows without a
    readable date, unchanged, to ``<target>/quarantine/<name>.parquet``; both
    are replaced whole.  ``n_stored`` counts a day's stored rows,
    ``n_repaired`` those whose date was written differently and ``n_clean``
    the rows left.  Cleaning a cleaned table changes nothing.
    """
    out = None
    for name, df in tables.items():
        clean = table_path(os.path.join(target, "clean"), name)
        clean_rows(df).write.mode("overwrite").parquet(clean)
        unreadable = df.where(repair_day(F.col(DATE)).isNull())
        unreadable.write.mode("overwrite").parquet(table_path(os.path.join(target, "quarantine"), name))
        # Distinct date texts are few, so each is repaired once; only the date column is read.
        stored = (
            df.groupBy(F.col(DATE).alias("_stored"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn(DATE, repair_day(F.col("_stored")))
            .where(F.col(DATE).isNotNull())
            .groupBy(DATE)
            .agg(
                F.sum("_n").alias("n_stored"),
                F.sum(F.when(F.col("_stored") != F.col(DATE), F.col("_n")).otherwise(0)).alias("n_repaired"),
            )
        )
        left = df.sparkSession.read.schema(df.schema).parquet(clean).groupBy(DATE).agg(F.count(F.lit(1)).alias("n_clean"))
        part = stored.join(left, DATE).select(F.lit(name).alias("source"), DATE, "n_stored", "n_repaired", "n_clean")
        out = part if out is None else out.unionByName(part)
    return out
