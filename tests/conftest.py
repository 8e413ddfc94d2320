"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("coverage_daily", "valuation_daily", "rating_daily", "report_requests", "feed_arrivals")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panelfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.panelfold.outputDir", str(tmp_path_factory.mktemp("output")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """A value in a form that compares equal across Spark and DuckDB results."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def row_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]
