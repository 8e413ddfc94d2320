"""Joining side tables onto the coverage spine.

Every spine row is kept.  Each side row with the same ``(target_date, code)``
adds its columns (repeats multiply), and a spine row without a match gets
NULLs.  NULL keys never match, and side rows without a spine row are dropped.

Both joins use the spine's keys, so the second join reuses the partitioning
of the first and the plan shuffles each table once.  Spine rows with a NULL
code cannot match; they get a salted join key so that many of them do not pile
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfold.spec import CODE, DATE, LINKS

# Long-frame column names of the side tables' columns that are renamed.
LONG_RENAMES = {"roe": "roe_n", "url_a": "ref_url_1", "url_b": "ref_url_2", "url_c": "ref_url_3"}


def enrich(spine: DataFrame, sides: list[DataFrame], on: tuple[str, ...] = (DATE, CODE)) -> DataFrame:
    """Left-joins each side onto ``spine`` by the ``on`` columns, in order.

    The result has the spine's columns, then each side's non-key columns.
    """
    *exact, salted = on
    # Only narrow columns spread the rows, so that the scan needn't read the links for it.
    spread = [c for c in spine.columns if c in (DATE, "name")] or exact
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(f"`{c}`") for c in spread]).cast("string"))
    out = spine.withColumn("_jk", F.coalesce(F.col(salted), salt))
    for i, side in enumerate(sides):
        renamed = {k: f"_s{i}_{k}" for k in on}
        s = side.where(F.col(salted).isNotNull()).withColumnsRenamed(renamed)
        cond = F.col("_jk") == F.col(renamed[salted])
        for k in exact:
            cond = cond & (F.col(k) == F.col(renamed[k]))
        out = out.join(s, cond, "left").drop(*renamed.values())
    return out.drop("_jk")


def enrich_by_code(spine: DataFrame, sides: list[DataFrame], together: list[str]) -> DataFrame:
    """:func:`enrich` with all rows of a code in one partition, given by the added column ``_place``.

    Windows and groups by ``_place`` and more need no further shuffle.  Rows
    without a code are spread by the columns in ``together``.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(F.lit(0), *[F.col(f"`{c}`") for c in together]).cast("string"))
    out = spine.withColumn("_place", F.coalesce(F.col(CODE), salt)).repartition("_place")
    for i, side in enumerate(sides):
        renamed = {k: f"_s{i}_{k}" for k in (DATE, CODE)}
        s = side.where(F.col(CODE).isNotNull()).withColumnsRenamed(renamed).repartition(renamed[CODE])
        same = (F.col("_place") == F.col(renamed[CODE])) & (F.col(DATE) == F.col(renamed[DATE]))
        out = out.join(s, same, "left").drop(*renamed.values())
    return out


def project_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Selects the long-frame columns, renaming ``roe`` and the three links."""
    back = {v: k for k, v in LONG_RENAMES.items()}
    return df.select(*[F.col(back.get(c, c)).alias(c) for c in columns])


LONG_COLUMNS = [
    "target_date",
    "code",
    "name",
    "sector",
    "price",
    "per",
    "yield_rate",
    "pbr",
    "roe_n",
    "earning_yield",
    "rating",
    "sales",
    "profit",
    "scale",
    "cheap",
    "growth",
    "profitab",
    "safety",
    "risk",
    "return_rate",
    "liquidity",
    "trend",
    "forex",
    "technical",
    *LINKS,
]


def long_frame(spine: DataFrame, valuation: DataFrame, ratings: DataFrame) -> DataFrame:
    """The 27-column long frame: every spine row with its valuation and rating rows."""
    return project_long(enrich(spine, [valuation, ratings]), LONG_COLUMNS)


def period_long_frame(
    spine: DataFrame, valuation: DataFrame, ratings: DataFrame, low: str, high: str, date: str = DATE
) -> DataFrame:
    """The long frame of spine rows dated in ``[low, high]`` as text.

    The same range filter is put on all three tables so that each scan is
    pruned, not only the spine's.
    """

    def rng(df: DataFrame) -> DataFrame:
        return df.where(F.col(date).between(F.lit(low), F.lit(high)))

    return long_frame(rng(spine), rng(valuation), rng(ratings))


def sector_frame(spine: DataFrame, valuation: DataFrame) -> DataFrame:
    """Spine rows with the sector of each matching valuation row (NULL when none)."""
    return enrich(spine, [valuation.select(DATE, CODE, "sector")])
