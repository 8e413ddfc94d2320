"""Long-to-wide reshaping of snapshot rows.

A report has one row per entity key and one block of metric columns per
date.  Snapshot tables do not enforce one row per key and date, so a key may
have several long rows on a date; the report then holds every combination of
one row per date (a key with 2 rows on one date and 3 on another gives 6
report rows), and a date without rows gives an empty block.

:func:`pivot_snapshots` builds this without joining per date.  Each long row
gets the index of every report row it belongs to, by mixed-radix counting:
with ``n_d`` rows of a key on date ``d`` and ``s_d`` the product of ``n`` over
the key's earlier dates, the long row ``i`` of date ``d`` belongs to report
rows ``r`` with ``(r // s_d) % n_d == i``.  Grouping by key and row index then
puts exactly one long row per date in each group, which is folded into a map
from date to metrics.  Keys with one row per date, the usual case, get index
0 only, so the whole pivot is one shuffle by key and one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfold.spec import DATE

ENTITY_KEYS = ["code", "name", "sector"]
REPEAT_BLOCK = 4096


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def distinct_entities(df: DataFrame, keys: list[str] = ENTITY_KEYS) -> DataFrame:
    """Distinct entity keys, NULL equal to NULL."""
    return df.select(*keys).distinct()


def snapshot_slice(df: DataFrame, day: str, keys: list[str], values: list[str], date: str = DATE) -> DataFrame:
    """One day's rows: keys, then values; no date column."""
    return df.where(F.col(date) == F.lit(day)).select(*keys, *values)


def label_metrics(
    df: DataFrame, day: str, values: list[str], labels: dict[str, str] | None = None
) -> DataFrame:
    """Renames each present value column to ``{label}_{day}``.

    A value without a label keeps its own name as the label; absent values
    are skipped.
    """
    labels = labels or {}
    present = [v for v in values if v in df.columns]
    return df.withColumnsRenamed({v: f"{labels.get(v, v)}_{day}" for v in present})


def merge_slices(base: DataFrame, slices: list[DataFrame], keys: list[str] = ENTITY_KEYS) -> DataFrame:
    """Full outer merge of labelled slices on ``keys``, NULL matching NULL.

    Each key gives every pairing of its rows in the slices; a slice without a
    row for the key gives NULLs.  ``base`` supplies further keys (it may be
    the distinct keys of all slices).  On a name clash of a non-key column
    the earlier frame wins.
    """
    out = base
    for s in slices:
        clash = [c for c in s.columns if c in out.columns and c not in keys]
        s = s.drop(*clash)
        r = {k: f"_r_{k}" for k in keys}
        s = s.withColumnsRenamed(r)
        cond = None
        for k in keys:
            c = out[k].eqNullSafe(s[r[k]])
            cond = c if cond is None else cond & c
        joined = out.join(s, cond, "full")
        rest = [c for c in joined.columns if c not in keys and c not in r.values()]
        out = joined.select(*[F.coalesce(F.col(k), F.col(r[k])).alias(k) for k in keys], *rest)
    return out


def with_report_row(
    long: DataFrame, keys: list[str], values: list[str], date: str = DATE, shuffle: bool = True
) -> DataFrame:
    """Adds ``_row``, one long row per report row it takes part in, and ``_rows``, the key's report rows.

    The frame is shuffled once by ``keys``; every window and the later
    grouping by key and ``_row`` reuse that partitioning.  With
    ``shuffle=False`` the caller has already partitioned the frame that way.
    """
    df = long.repartition(*[_q(k) for k in keys]) if shuffle else long
    kd = [*[_q(k) for k in keys], _q(date)]
    # Rows of one key and day are numbered in a fixed order so that a rerun or
    # a retried task numbers them the same way; the hash settles nearly every
    # comparison in one step and the values break its rare ties.
    order = [F.xxhash64(*[_q(v) for v in values])] + [_q(v).asc_nulls_last() for v in values]
    # Two window specs, each used with two frames, so the plan has two window
    # operators over one sort.
    w_row = Window.partitionBy(*kd).orderBy(*order)
    w_day = w_row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_day = Window.partitionBy(*[_q(k) for k in keys]).orderBy(_q(date))
    w_upto = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    w_key = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.withColumn("_i", F.row_number().over(w_row) - 1).withColumn("_n", F.count(F.lit(1)).over(w_day))
    factor = F.when(F.col("_i") == 0, F.col("_n")).otherwise(F.lit(1))
    df = df.withColumn("_upto", F.round(F.product(factor).over(w_upto)).cast("long")).withColumn(
        "_rows", F.round(F.product(factor).over(w_key)).cast("long")
    )
    stride = (F.col("_upto") / F.col("_n")).cast("long")
    span = stride * F.col("_n")
    reps = (F.col("_rows") / F.col("_n")).cast("long")
    # Repetitions are counted off in blocks, so that no array is as long as the key's report rows.
    zero, block = F.lit(0).cast("long"), F.lit(REPEAT_BLOCK).cast("long")
    df = df.withColumn("_b", F.explode(F.sequence(zero, reps - 1, block)))
    df = df.withColumn("_q", F.explode(F.sequence(F.col("_b"), F.least(F.col("_b") + block, reps) - 1)))
    q = F.col("_q")
    row = (q / stride).cast("long") * span + F.col("_i") * stride + q % stride
    return df.withColumn("_row", row).drop("_q", "_b", "_i", "_n", "_upto")


def pivot_cells(
    long: DataFrame, keys: list[str], values: list[str], date: str = DATE, shuffle: bool = True, also: tuple[Column, ...] = ()
) -> DataFrame:
    """One row per report row: keys, ``_row`` and ``_cells``, a map from date to a struct of values.

    ``also`` are further aggregates of the report row's long rows.
    """
    rows = with_report_row(long, keys, values, date, shuffle)
    cell = F.struct(_q(date).alias("d"), F.struct(*[_q(v) for v in values]).alias("v"))
    return rows.groupBy(*[_q(k) for k in keys], F.col("_row")).agg(
        F.map_from_entries(F.collect_list(cell)).alias("_cells"), *also
    )


def lists_by_day(rows: DataFrame, keys: list[str], values: list[str], day: str = "_at") -> DataFrame:
    """One row per key with ``_lists``: under each day's number, from 0, the structs of that day's ``values``.

    Days without rows are NULL or lie past the end, so read them with ``get``.
    """
    lists = rows.groupBy(*[_q(k) for k in keys], _q(day).alias("_at")).agg(F.collect_list(F.struct(*[_q(v) for v in values])).alias("_v"))
    days = lists.groupBy(*[_q(k) for k in keys]).agg(F.sort_array(F.collect_list(F.struct("_at", "_v"))).alias("_e"))
    missing = f"array_repeat(CAST(NULL AS {lists.schema['_v'].dataType.simpleString()}), x._at - IF(i = 0, 0, _e[i - 1]._at + 1))"
    filled = F.expr(f"flatten(transform(_e, (x, i) -> concat({missing}, array(x._v))))")
    return days.select(*[_q(k) for k in keys], filled.alias("_lists"))


def check_unique(long: DataFrame, keys: list[str], date: str = DATE) -> None:
    """Raises ``ValueError`` when some key has more than one row on a date (NULL keys compare equal)."""
    repeated = long.groupBy(*[_q(k) for k in keys], _q(date)).count().where(F.col("count") > 1)
    example = repeated.limit(1).collect()
    if example:
        raise ValueError(f"repeated rows for one key and date, such as {example[0].asDict()}")


def pivot_snapshots(
    long: DataFrame,
    keys: list[str],
    values: list[str],
    dates: list[str],
    date: str = DATE,
    labels: dict[str, str] | None = None,
    on_duplicate: str = "expand",
) -> DataFrame:
    """Long to wide: keys, then ``{label}_{date}`` for each date and value, NULL where missing.

    ``dates`` fixes the blocks and their order (usually newest first); long
    rows on other dates are ignored.  Missing keys or date columns raise
    ``ValueError``; absent values are skipped.  A key with several rows on a
    date gives every combination of them (``on_duplicate="expand"``), or
    raises ``ValueError`` with ``on_duplicate="error"``.
    """
    missing = sorted({*keys, date} - set(long.columns))
    if missing:
        raise ValueError(f"missing columns: {missing}")
    if on_duplicate not in ("expand", "error"):
        raise ValueError(f"on_duplicate must be 'expand' or 'error', not {on_duplicate!r}")
    if on_duplicate == "error":
        check_unique(long, keys, date)
    values = [v for v in values if v in long.columns]
    labels = labels or {}
    long = long.where(F.col(date).isin(list(dates))) if dates else long.where(F.lit(False))
    cells = pivot_cells(long, keys, values, date)
    blocks = [F.col("_cells")[F.lit(d)].alias(f"_b{i}") for i, d in enumerate(dates)]
    staged = cells.select(*[_q(k) for k in keys], *blocks)
    out = [_q(k) for k in keys]
    for i, d in enumerate(dates):
        out += [F.col(f"_b{i}")[v].alias(f"{labels.get(v, v)}_{d}") for v in values]
    return staged.select(*out)
