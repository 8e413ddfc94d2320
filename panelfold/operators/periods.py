"""Selecting snapshot days by period.

A period selects the distinct spine dates ``t`` with ``low <= t <= high``
compared as text.  Values are not cleaned first: a malformed date that falls
inside the text range counts, as it does in the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfold.functions.dates import day_text, is_valid_day, period_sides
from panelfold.spec import DATE

# Distinct date values are few (about one per calendar day), so tables of them
# may be broadcast; beyond this many rows the joins below shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, size: str = "1") -> DataFrame:
    """Marks ``df`` for broadcast when the sum of ``size`` over its rows is at most ``BROADCAST_ROW_LIMIT``."""
    total = df.agg(F.sum(F.expr(size))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROW_LIMIT else df


def period_bounds(period: str) -> tuple[str, str]:
    """``yyyyMMdd`` bounds of a typed period; raises ``ValueError`` when it is invalid.

    Forms and rules are those of :func:`panelfold.functions.dates.resolve_period`.
    Parsing happens on the driver, before any data is read.
    """
    text = (period or "").strip()
    parts = text.split("-")
    if len(parts) > 2 or not text:
        raise ValueError(f"invalid period: {period!r}")
    start = parts[0].strip()
    end = parts[-1].strip()
    if len(parts) == 2 and len(end) == 4:
        end = start[:4] + end

    def check(day: str) -> str:
        if len(day) != 8 or not day.isascii() or not day.isdigit() or day.startswith("0000"):
            raise ValueError(f"invalid period: {period!r}")
        try:
            dt.datetime.strptime(day, "%Y%m%d")
        except ValueError:
            raise ValueError(f"invalid period: {period!r}") from None
        return day

    return check(start), check(end)


def filter_period(df: DataFrame, low: str, high: str, date: str = DATE) -> DataFrame:
    """Rows whose date lies in ``[low, high]`` as text; pushes down to the scan."""
    return df.where(F.col(date).between(F.lit(low), F.lit(high)))


def filter_dates(df: DataFrame, dates: list[str], date: str = DATE) -> DataFrame:
    """Rows whose date is one of ``dates``; an empty list keeps no rows."""
    if not dates:
        return df.where(F.lit(False))
    return df.where(F.col(date).isin(list(dates)))


def available_dates(
    df: DataFrame, low: str | None = None, high: str | None = None, descending: bool = False, date: str = DATE
) -> DataFrame:
    """Sorted distinct dates of ``df``, optionally within ``[low, high]`` as text."""
    if low is not None:
        df = filter_period(df, low, high, date)
    out = df.select(date).distinct()
    return out.orderBy(F.col(date).desc() if descending else F.col(date).asc())


def collect_dates(df: DataFrame, low: str, high: str, date: str = DATE) -> list[str]:
    """The distinct dates in ``[low, high]``, newest first, on the driver.

    A report's columns depend on them, so they are needed before its plan
    exists.  Their number is bounded by the days in the period.
    """
    rows = filter_period(df, low, high, date).select(date).distinct().collect()
    return sorted((r[0] for r in rows), reverse=True)


def with_period_bounds(requests: DataFrame, period: str = "period") -> DataFrame:
    """Adds ``start_date`` and ``end_date`` (NULL when the period is invalid).

    The rules are those of :func:`panelfold.functions.dates.resolve_period`;
    the period's sides are extracted once and each side parsed once.
    """
    cols = requests.columns
    start, end = period_sides(F.col(period))
    df = requests.withColumns({"_s": start, "_e": end})
    df = df.withColumns({"_sd": _day(F.col("_s")), "_ed": _day(F.col("_e"))})
    ok = F.col("_sd").isNotNull() & F.col("_ed").isNotNull()
    return df.select(*cols, F.when(ok, F.col("_sd")).alias("start_date"), F.when(ok, F.col("_ed")).alias("end_date"))


def _day(text: Column) -> Column:
    return F.when(~text.startswith("0000"), F.try_to_date(text, "yyyyMMdd"))


def _calendar_days(start: Column, end: Column) -> Column:
    """Every calendar day from ``start`` to ``end`` as ``yyyyMMdd`` text (none when reversed)."""
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    return F.transform(F.coalesce(days, F.array().cast("array<date>")), lambda d: day_text(d))


def period_dates(periods: DataFrame, dates: DataFrame, date: str = DATE) -> DataFrame:
    """Pairs each period row with every distinct date value it selects.

    ``periods`` carries DATE columns ``start_date`` and ``end_date``; ``dates``
    holds date text in column ``date`` (repeats are removed here).  A date
    ``t`` is selected when ``yyyyMMdd(start) <= t <= yyyyMMdd(end)`` as text.

    Rather than a range join, valid days are found by expanding each period
    into its calendar days and joining on equality, which shuffles or
    broadcasts like any equi-join.  Malformed date values, which may still
    fall inside a text range, are joined on how they begin and then compared.
    """
    distinct = dates.select(F.col(date).alias("_t")).distinct()
    valid = distinct.where(is_valid_day(F.col("_t")))
    odd = distinct.where(~is_valid_day(F.col("_t")))
    # One small job sizes both sides before deciding what to broadcast.
    sizes = {r["_ok"]: r["count"] for r in distinct.groupBy(is_valid_day(F.col("_t")).alias("_ok")).count().collect()}
    n_valid, n_odd = sizes.get(True, 0), sizes.get(False, 0)

    days = periods.withColumn("_t", F.explode(_calendar_days(F.col("start_date"), F.col("end_date"))))
    if n_valid <= BROADCAST_ROW_LIMIT:
        valid = F.broadcast(valid)
    on_valid = days.join(valid, "_t", "inner")

    if n_odd == 0:
        out = on_valid
    else:
        low = day_text(F.col("start_date"))
        high = day_text(F.col("end_date"))
        # Text between two days begins with a year of the period, or else with one of its first digits.
        years = F.sequence(F.year("start_date"), F.year("end_date"))
        digits = F.sequence(F.substring(low, 1, 1).cast("int"), F.substring(high, 1, 1).cast("int"))
        begins = F.concat(
            F.transform(years, lambda y: F.lpad(y.cast("string"), 4, "0")), F.transform(digits, lambda d: d.cast("string"))
        )
        by_year = F.col("_t").rlike("^[0-9]{4}")
        odd = odd.withColumn("_begin", F.when(by_year, F.substring("_t", 1, 4)).otherwise(F.substring("_t", 1, 1)))
        on_odd = (
            periods.where("start_date <= end_date")
            .withColumn("_begin", F.explode(begins))
            .join(odd, "_begin")
            .where(F.col("_t").between(low, high))
            .drop("_begin")
        )
        out = on_valid.unionByName(on_odd)
    return out.withColumnRenamed("_t", date)
