"""Analyses of stored figures: suspect values, lasting level shifts and usual ranges."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfold.functions.dates import day_text
from panelfold.operators.periods import with_period_bounds
from panelfold.plans.cleaning import clean_rows
from panelfold.spec import CODE, DATE

NEIGHBOUR_DAYS = 5
SKETCH_SIZE = 1024  # ranks are off by about 0.3 %
POINTS = 256  # ranks are off by at most 0.2 % more
RATIOS = {"per": "per", "yield_rate": "yield_rate", "pbr": "pbr", "roe": "roe_n", "earning_yield": "earning_yield"}


def _middle(values: Column) -> Column:
    """The median of an array, the mean of the middle two for an even number; NULL for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return F.when(n > 0, F.when(n % 2 == 1, low).otherwise((low + high) / 2))


def suspect_figures(valuation: DataFrame, ratings: DataFrame, times: float = 2.0) -> DataFrame:
    """Values more than ``times`` off what is usual for the same code and metric on the days around them.

    Looks at price, per, pbr and sales in the cleaned tables.  ``usual`` is
    the median of all distinct values on the five nearest earlier and the
    five nearest later days that have any.  Only a positive ``usual`` is
    compared; values without neighbours and rows without a code are left out.
    """
    cells = None
    for table, metrics in ((valuation, ("price", "per", "pbr")), (ratings, ("sales",))):
        rows = clean_rows(table.select(DATE, CODE, *metrics)).where(F.col(CODE).isNotNull())
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        part = rows.select(CODE, DATE, F.inline(pairs)).where("value IS NOT NULL AND NOT isnan(value)")
        cells = part if cells is None else cells.unionByName(part)
    days = cells.groupBy(CODE, "metric", DATE).agg(F.collect_set("value").alias("_values"))
    history = Window.partitionBy(CODE, "metric").orderBy(DATE)
    around = [
        F.flatten(F.collect_list("_values").over(history.rowsBetween(*rows)))
        for rows in ((-NEIGHBOUR_DAYS, -1), (1, NEIGHBOUR_DAYS))
    ]
    usual = days.withColumn("_near", F.concat(*around)).withColumn("usual", _middle(F.col("_near"))).where("usual > 0")
    off = (F.col("value") > F.col("usual") * times) | (F.col("value") < F.col("usual") / times)
    return usual.select(CODE, DATE, "metric", F.explode("_values").alias("value"), "usual").where(off)


def level_segments(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of ``values`` end, so that squared deviations from segment means plus ``penalty`` each are least.

    The best cut of the first n values is known for every smaller n.  A start
    that is worse than the best even without a penalty can't win later and is
    dropped, so long level histories take little more than linear time.
    """
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best, before = np.zeros(len(values) + 1), np.zeros(len(values) + 1, np.int64)
    starts = np.array([0])
    for n in range(1, len(values) + 1):
        spread = squares[n] - squares[starts] - (sums[n] - sums[starts]) ** 2 / (n - starts)
        cost = best[starts] + np.maximum(spread, 0)
        least = int(cost.argmin())
        best[n], before[n] = cost[least] + penalty, starts[least]
        starts = np.append(starts[cost <= best[n]], n)
    ends = [len(values)]
    while before[ends[-1]]:
        ends.append(int(before[ends[-1]]))
    return ends[::-1]


def price_level_shifts(valuation: DataFrame, penalty: float = 2.0) -> DataFrame:
    """Each code's price history, cut where its level shifts lastingly.

    A day's price is the median of its distinct prices in the cleaned table;
    only finite prices above 0 of known codes count.  The cuts make the
    squared deviations of log prices from their segment's mean, plus
    ``penalty`` per segment, least.  Returns each segment's ``first_date``,
    ``last_date``, ``n_days`` and ``level``, its geometric mean price.
    """
    prices = (
        clean_rows(valuation.select(DATE, CODE, "price"))
        .where(F.col(CODE).isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
        .groupBy(CODE, DATE)
        .agg(F.median("price").alias("price"))
    )
    # One entry per day, so a history is bounded by the feed's days.
    histories = prices.groupBy(CODE).agg(F.sort_array(F.collect_list(F.struct(DATE, F.log("price").alias("log")))).alias("_days"))

    @F.arrow_udf("array<struct<first:int,last:int,level:double>>")
    def cut(logs: pa.Array) -> pa.Array:
        rows = []
        for history in logs:
            values = history.values.to_numpy()
            ends = level_segments(values, penalty)
            rows.append(
                [{"first": a, "last": b - 1, "level": float(np.exp(values[a:b].mean()))} for a, b in zip([0, *ends], ends)]
            )
        return pa.array(rows, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("level", pa.float64())])))

    segments = histories.select(CODE, "_days", F.explode(cut(F.col("_days.log"))).alias("_s"))
    return segments.select(
        CODE,
        F.get("_days", F.col("_s.first"))[DATE].alias("first_date"),
        F.get("_days", F.col("_s.last"))[DATE].alias("last_date"),
        (F.col("_s.last") - F.col("_s.first") + 1).cast("long").alias("n_days"),
        F.col("_s.level").alias("level"),
    )


def _range_quartiles(low: list[str], high: list[str], dates: list[str], counts: np.ndarray, points: list[np.ndarray]) -> np.ndarray:
    """Per range of dates, as text: how many values it has and their quartiles; the dates are in ascending order.

    A date's ``points`` each stand for an equal part of its values.
    """
    ends = np.concatenate([[0], np.cumsum([len(p) for p in points])])
    values, totals = np.concatenate(points), np.concatenate([[0], np.cumsum(counts)])
    weights = np.repeat(counts / np.diff(ends), np.diff(ends))
    order = np.argsort(values, kind="stable")
    found = np.zeros((len(low), 4))
    for n, (a, b) in enumerate(zip(low, high)):
        first, last = bisect_left(dates, a), bisect_right(dates, b)
        if first >= last:
            continue
        i, j = ends[first], ends[last]
        # A long range is picked from the order of all points, a short one is sorted by itself.
        own = order[(order >= i) & (order < j)] if (j - i) * 8 > len(order) else i + np.argsort(values[i:j], kind="stable")
        reached = np.cumsum(weights[own])
        at = np.searchsorted(reached, reached[-1] * np.array([0.25, 0.5, 0.75]))
        found[n] = totals[last] - totals[first], *values[own[np.minimum(at, len(own) - 1)]]
    return found


def sector_ranges(requests: DataFrame, valuation: DataFrame) -> DataFrame:
    """Quartiles of the valuation ratios per sector for every distinct requested period.

    Each day's values are summarised once, in ``POINTS`` equally spaced
    quantiles.  The summaries of one sector and metric then meet all periods
    in one place, so that none is copied for the periods that overlap it.
    """
    periods = with_period_bounds(requests).where("start_date IS NOT NULL").select("start_date", "end_date").distinct()
    known = {m: F.when(~F.isnan(c), F.col(c)) for c, m in RATIOS.items()}
    sketches = [F.struct(F.count(v).alias("n"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch")).alias(m) for m, v in known.items()]
    per_day = valuation.where(F.col(DATE).isNotNull()).groupBy(DATE, "sector").agg(*sketches)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}.n").alias("n"), F.col(f"{m}.sketch").alias("sketch")) for m in known])
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    days = per_day.select(DATE, "sector", F.inline(metrics)).where("n > 0")
    days = days.select("sector", "metric", DATE, "n", F.kll_sketch_get_quantile_double("sketch", ranks).alias("points")).checkpoint()

    bounds = periods.select("start_date", "end_date", day_text(F.col("start_date")).alias("low"), day_text(F.col("end_date")).alias("high"))
    asked = bounds.crossJoin(F.broadcast(days.selectExpr("sector AS of_sector", "metric AS of_metric").distinct()))

    def ranges(wanted: pa.Table, summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(DATE)
        points = summaries["points"].combine_chunks()
        parts = np.split(points.flatten().to_numpy(), np.cumsum(points.value_lengths().to_numpy())[:-1])
        low, high = wanted["low"].to_pylist(), wanted["high"].to_pylist()
        found = _range_quartiles(low, high, summaries[DATE].to_pylist(), summaries["n"].to_numpy(), parts)
        columns = dict(zip(("start_date", "end_date", "sector", "metric"), wanted.select(["start_date", "end_date", "of_sector", "of_metric"])))
        columns["n_values"] = pa.array(found[:, 0].astype(np.int64))
        return pa.table(columns | {q: found[:, i] for i, q in enumerate(("q1", "median", "q3"), 1)})

    schema = "start_date date, end_date date, sector string, metric string, n_values long, q1 double, median double, q3 double"
    return asked.groupBy("of_sector", "of_metric").cogroup(days.groupBy("sector", "metric")).applyInArrow(ranges, schema).where("n_values > 0")
