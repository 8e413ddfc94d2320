"""Column expressions for snapshot days and typed report periods.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, no-break and full-width spaces included) at either end.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """``text`` without Unicode white space at either end."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_valid_day(text: Column) -> Column:
    """True when ``text`` is eight ASCII digits forming a real ``yyyyMMdd`` day.

    Spaces, separators, impossible days such as ``20250230`` and year zero are
    invalid.  NULL text is invalid too (the result is never NULL).
    """
    return F.coalesce(
        text.rlike("^[0-9]{8}$")
        & ~text.startswith("0000")
        & F.try_to_date(text, "yyyyMMdd").isNotNull(),
        F.lit(False),
    )


def repair_day(text: Column) -> Column:
    """The ``yyyyMMdd`` day that ``text`` names, or NULL when it names none.

    White space at either end is ignored, and ``yyyy-MM-dd`` is read too.
    """
    bare = strip_space(text)
    digits = F.when(bare.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.replace(bare, F.lit("-"), F.lit(""))).otherwise(bare)
    return F.when(is_valid_day(digits), digits)


# A typed period: one day, or two sides around a single "-", with Unicode
# white space allowed around the whole text and around each side.
PERIOD_PATTERN = r"(?U)^\s*([0-9]{8})\s*(?:-\s*([0-9]{8}|[0-9]{4})\s*)?$"


def period_sides(period: Column) -> tuple[Column, Column]:
    """The start and end text of a typed period, empty text when it has no such form.

    A four-character end takes the start's first four characters (its year)
    in front; a period without an end ends on its start.
    """
    start = F.regexp_extract(period, PERIOD_PATTERN, 1)
    end = F.regexp_extract(period, PERIOD_PATTERN, 2)
    end = F.when(end == "", start).when(F.length(end) == 4, F.concat(F.substring(start, 1, 4), end)).otherwise(end)
    return start, end


def _day_of_digits(text: Column) -> Column:
    return F.when(~text.startswith("0000"), F.try_to_date(text, "yyyyMMdd"))


def resolve_period(period: Column) -> Column:
    """Inclusive bounds of a typed period as ``struct<start_date: date, end_date: date>``.

    Accepted forms, with white space ignored around the whole text and around
    each side of the ``-``: ``yyyyMMdd`` (one day), ``yyyyMMdd-yyyyMMdd`` and
    ``yyyyMMdd-MMdd``, where a four-character end takes the start's year.
    Each side must be a real day.  There is no year rollover, so an end
    before the start is kept as is.  Anything else, NULL and empty text
    included, gives NULL bounds.
    """
    start, end = period_sides(period)
    start_day, end_day = _day_of_digits(start), _day_of_digits(end)
    ok = start_day.isNotNull() & end_day.isNotNull()
    return F.struct(F.when(ok, start_day).alias("start_date"), F.when(ok, end_day).alias("end_date"))


def day_text(day: Column) -> Column:
    """A DATE as ``yyyyMMdd`` text."""
    return F.date_format(day, "yyyyMMdd")


def in_text_range(date_text: Column, low: str | Column, high: str | Column) -> Column:
    """``low <= date_text <= high``, comparing text by code points."""
    return date_text.between(low, high)
