"""Data-quality audits of the snapshot feeds.

Reports silently depend on the feeds: repeated keys multiply report rows,
malformed dates fall out of periods, side rows without a spine row never
show, and missing side rows split or blank report rows.  These audits find
each case.

They are aggregations written to combine map-side before any shuffle.  Where
rows of several tables must be compared on ``(target_date, code)`` they are
unioned with flags and grouped once, rather than joined, so a hot key never
meets a matching hot key on the other side.  Counts per day are taken in two
steps (by day and code, then by day) so the work spreads over many tasks even
though there are only a few hundred days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfold.functions.dates import is_valid_day
from panelfold.spec import CODE, DATE


def duplicate_keys(df: DataFrame, source: str, keys: tuple[str, ...] = (DATE, CODE)) -> DataFrame:
    """Keys stored more than once, with their row count and distinct whole-row count.

    NULL is one key value; whole rows compare NULL equal to NULL and NaN
    equal to NaN.  ``n_distinct`` below ``n_rows`` means exact repeats;
    above 1 means conflicting values.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(source).alias("source"), *keys, "n_rows", "n_distinct"
    )


def bad_date_rows(df: DataFrame, date: str = DATE) -> DataFrame:
    """Rows whose date is not a valid ``yyyyMMdd`` day, unchanged."""
    return df.where(~is_valid_day(F.col(date)))


def clean_date_rows(df: DataFrame, date: str = DATE) -> DataFrame:
    """Rows whose date is a valid ``yyyyMMdd`` day, unchanged."""
    return df.where(is_valid_day(F.col(date)))


def bad_dates(df: DataFrame, source: str, date: str = DATE) -> DataFrame:
    """One row per distinct invalid date value with its row count."""
    return (
        bad_date_rows(df, date)
        .groupBy(date)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(source).alias("source"), date, "n_rows")
    )


def feed_freshness(arrivals: DataFrame) -> DataFrame:
    """Per feed and day, dates compared as stored: when its last row arrived."""
    return arrivals.groupBy("feed", DATE).agg(F.max("arrived_at").alias("last_arrived_at"))


def _flagged(df: DataFrame, flag: str, flags: list[str], keep_null_code: bool) -> DataFrame:
    rows = df if keep_null_code else df.where(F.col(CODE).isNotNull())
    return rows.select(DATE, CODE, *[F.lit(f == flag).alias(f) for f in flags])


def presence(spine: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """Per distinct ``(target_date, code)``: which tables have a row for it.

    Columns: the keys, ``covered`` (the spine has it) and one flag per side
    name.  A NULL code is a key of its own on the spine; side rows with a NULL
    code are left out since they never match.
    """
    flags = ["covered", *sides]
    parts = [_flagged(spine, "covered", flags, True)]
    parts += [_flagged(s, name, flags, False) for name, s in sides.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(DATE, CODE).agg(*[F.max(f).alias(f) for f in flags])


def daily_feed_coverage(spine: DataFrame, valuation: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per spine day: distinct non-NULL codes, and how many of them each side delivered."""
    p = presence(spine, {"has_valuation": valuation, "has_rating": ratings}).where("covered")
    real = F.col(CODE).isNotNull()
    return p.groupBy(DATE).agg(
        F.count(F.when(real, F.lit(1))).alias("spine_codes"),
        F.count(F.when(real & F.col("has_valuation"), F.lit(1))).alias("with_valuation"),
        F.count(F.when(real & F.col("has_rating"), F.lit(1))).alias("with_rating"),
    )


def missing_side_rows(spine: DataFrame, valuation: DataFrame, ratings: DataFrame) -> DataFrame:
    """Spine keys lacking a valuation or a rating row, with a flag for each side."""
    p = presence(spine, {"has_valuation": valuation, "has_rating": ratings})
    return p.where(F.col("covered") & ~(F.col("has_valuation") & F.col("has_rating"))).select(
        DATE, CODE, "has_valuation", "has_rating"
    )


def unmatched_side_rows(spine: DataFrame, side: DataFrame, source: str) -> DataFrame:
    """Side rows that no spine row picks up, counted per key (repeats included).

    A NULL code never matches, so such rows are always unmatched.
    """
    per_key = side.groupBy(DATE, CODE).agg(F.count(F.lit(1)).alias("n_rows"))
    spine_keys = spine.where(F.col(CODE).isNotNull()).select(DATE, CODE).distinct()
    return per_key.join(spine_keys, [DATE, CODE], "left_anti").select(
        F.lit(source).alias("source"), DATE, CODE, "n_rows"
    )


def value_history(df: DataFrame, key: str, value: str, date: str = DATE) -> DataFrame:
    """Per distinct ``(key, value)``: first and last date as text and the number of distinct dates.

    NULL counts as a value in both columns.
    """
    days = df.select(key, value, date).distinct()
    return days.groupBy(key, value).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count(date).alias("n_dates"),
    )


def split_codes(entities: DataFrame) -> DataFrame:
    """Codes with more than one entity key, from distinct ``(code, name, sector)`` keys.

    Names and sectors are counted with NULL as a value.
    """
    return (
        entities.groupBy(CODE)
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.count_distinct(F.struct("name")).alias("n_names"),
            F.count_distinct(F.struct("sector")).alias("n_sectors"),
            F.max(F.col("sector").isNull()).alias("null_sector"),
        )
        .where(F.col("n_keys") > 1)
    )


def uncovered_codes(valuation: DataFrame, spine: DataFrame) -> DataFrame:
    """Non-NULL side codes that never appear in the spine, with their date span and row count.

    Both sides are reduced to one row per code before they meet.
    """
    per_code = (
        valuation.where(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"), F.count(F.lit(1)).alias("n_rows"))
    )
    covered = spine.where(F.col(CODE).isNotNull()).select(CODE).distinct()
    return per_code.join(covered, CODE, "left_anti")


def stale_codes(spine: DataFrame) -> DataFrame:
    """Codes whose newest date is older than the newest date of all rows (NULL is one code)."""
    last = spine.groupBy(CODE).agg(F.max(DATE).alias("last_date"))
    newest = spine.select(F.max(DATE)).scalar()
    return last.where(F.col("last_date") < newest)
