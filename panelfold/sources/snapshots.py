"""Reading snapshot tables with their declared schema.

Any Spark source works (Parquet, CSV, ORC, JDBC, a catalog table).  Each read
selects the declared columns by name and casts them to the declared types, so
extra stored columns are pruned at the scan.  A date column stored as an
integer, a date or a timestamp is turned into ``yyyyMMdd`` text; text dates
are kept exactly as stored, malformed ones included, so audits can see them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfold.spec import ARRIVAL_SCHEMA, DATE, REQUEST_SCHEMA, SNAPSHOT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def day_text(column: Column, data_type: T.DataType) -> Column:
    """A date column of any stored type as ``yyyyMMdd`` text."""
    if isinstance(data_type, T.StringType):
        return column
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.date_format(column, "yyyyMMdd")
    if isinstance(data_type, T.IntegralType):
        digits = column.cast("string")
        # Longer numbers aren't days; they stay whole, so that audits see them.
        return F.when(F.length(digits) < 8, F.lpad(digits, 8, "0")).otherwise(digits)
    return column.cast("string")


def conform(df: DataFrame, schema: T.StructType, date_column: str | None = DATE) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with its types; the date column becomes text."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(f.name for f in schema.fields if f.name not in stored)
    if missing:
        raise ValueError(f"missing columns: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name == date_column:
            c = day_text(c, stored[f.name])
        elif stored[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_snapshots(
    spark: SparkSession,
    source: str,
    table: str,
    format: str = "parquet",
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read one snapshot table from ``source`` with its declared schema.

    ``table`` names the declared schema (``coverage_daily``,
    ``valuation_daily`` or ``rating_daily``) unless ``schema`` is given.  With
    ``format="table"`` the source is a catalog table name.
    """
    schema = schema or SNAPSHOT_SCHEMAS[table]
    if format == "table":
        df = spark.table(source)
    else:
        df = spark.read.format(format).options(**options).load(source)
    return conform(df, schema)


def read_requests(spark: SparkSession, source: str, format: str = "parquet", **options: str) -> DataFrame:
    """Read the report requests table with its declared schema."""
    if format == "table":
        df = spark.table(source)
    else:
        df = spark.read.format(format).options(**options).load(source)
    return conform(df, REQUEST_SCHEMA, date_column=None)


def read_arrivals(spark: SparkSession, source: str, format: str = "parquet", **options: str) -> DataFrame:
    """Read the delivery log of the snapshot tables with its declared schema."""
    return read_snapshots(spark, source, "feed_arrivals", format, ARRIVAL_SCHEMA, **options)


def load_snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The coverage spine and the two side tables stored as Parquet under ``tables_dir``."""
    return tuple(
        read_snapshots(spark, table_path(tables_dir, name), name)
        for name in ("coverage_daily", "valuation_daily", "rating_daily")
    )
