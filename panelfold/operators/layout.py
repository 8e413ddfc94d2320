"""Ordering, stamping and rendering report frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfold.functions.text import with_value_text


def stamp_dates(df: DataFrame, dates: list[str], name: str = "report_dates") -> DataFrame:
    """Prepends a constant column of all report dates, joined by ``,`` in the given order."""
    return df.select(F.lit(",".join(dates)).alias(name), "*")


def layout_report(df: DataFrame, columns: list[str], aliases: dict[str, str] | None = None) -> DataFrame:
    """Selects ``columns`` that are present, in order, renamed by ``aliases``; others are dropped."""
    aliases = aliases or {}
    present = [c for c in columns if c in df.columns]
    return df.select(*[F.col(f"`{c}`").alias(aliases.get(c, c)) for c in present])


def sort_report(df: DataFrame, keys: list[str], single_partition: bool = False) -> DataFrame:
    """Rows ascending by ``keys``, NULLs last.

    The default is a distributed sort whose part files are in order; with
    ``single_partition`` the rows are gathered into one ordered partition,
    for targets that need a single file.
    """
    order = [F.col(f"`{k}`").asc_nulls_last() for k in keys]
    if single_partition:
        return df.repartition(1).sortWithinPartitions(*order)
    return df.orderBy(*order)


def render_text(df: DataFrame, columns: list[str] | None = None, empty_missing: bool = True) -> DataFrame:
    """Turns ``columns`` (all by default) into text the way Python prints values.

    Missing values (NULL, NaN) become empty text, or stay NULL when
    ``empty_missing`` is false.
    """
    return with_value_text(df, columns, empty_missing)
