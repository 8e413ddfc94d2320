"""Mixing sources to target weights by entropy balancing.

Among all document rates that give every source its target number of words,
the ones closest to "each document once" (in relative entropy, with a cap)
are an exponential tilt of the document's size.  The tilt of each source
solves a convex dual; Newton steps over a histogram of document sizes find
it.  The rates are then rounded to whole copies so that what one document
gets too little, the next of about the same size gets more, and a few
documents make up for what a source is still off.

Everything is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfold.sources.sinks import checkpoint_dir

UNIT = 1_000_000_000  # rates are rounded to billionths, so that sums don't depend on their order
EXACT = "decimal(38,6)"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, total: float, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to sources with their ``source_size`` and ``weight``.

    Targets add up to ``total`` times all sizes and follow the weights, but
    stop at ``most`` times a source's size; what is cut off is shared among
    the others by weight until no target is above its limit.  The window
    holds one row per source.
    """
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Share per unit of weight if all sources before this one are at their limits.
    rest = F.sum("source_size").over(every) * F.lit(float(total)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = sources.withColumn("_level", rest / F.sum("weight").over(onward))
    levels = levels.withColumn("_free", limit > F.col("_level") * F.col("weight"))
    level = F.max(F.when(F.col("_free"), F.col("_level"))).over(every)
    return levels.withColumn("target", F.when(F.col("_free"), level * F.col("weight")).otherwise(limit)).drop(
        "_level", "_free"
    )


def _rate(size: Column, tilt: Column, most: float) -> Column:
    return F.when(tilt.isNull(), F.lit(float(most))).otherwise(F.least(F.lit(float(most)), F.exp(tilt * size)))


def source_tilts(
    sizes: DataFrame, targets: DataFrame, most: float = 2.0, tolerance: float = 1e-7, max_steps: int = 60
) -> DataFrame:
    """Tilt of each source in ``targets``, for which its documents' rates add up to its target.

    ``sizes`` counts documents (``n``) by source and size.  Newton steps that
    leave the interval known to hold the solution are replaced by halving
    it.  A source whose target is all it can give has a null tilt: each of
    its documents is taken ``most`` times.
    """
    mean = F.col("source_size") / F.col("n_docs")
    state = targets.select(
        "source",
        "target",
        F.greatest(mean, F.lit(1.0)).alias("mean"),
        F.lit(0.0).alias("tilt"),
        F.lit(-1e3).alias("low"),
        F.lit(1e3).alias("high"),
        (F.col("target") >= F.col("source_size") * F.lit(most * (1 - tolerance))).alias("done"),
    ).withColumn("tilt", F.when(~F.col("done"), F.col("tilt")))
    state = state.checkpoint()
    for _ in range(max_steps):
        open_ = state.where(~F.col("done"))
        if open_.isEmpty():
            break
        # Tilts apply to sizes relative to the source's mean.
        relative = F.col("size") / F.col("mean")
        rate = _rate(relative, F.col("tilt"), most)
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < most, words * relative).otherwise(0.0)
        sums = (
            sizes.withColumnRenamed("source", "_of")
            .join(open_, F.col("_of").eqNullSafe(F.col("source")))
            .groupBy("source", "target", "mean", "tilt", "low", "high")
            .agg(F.sum(words.cast(EXACT)).cast("double").alias("_words"), F.sum(slope.cast(EXACT)).cast("double").alias("_slope"))
        )
        over = F.col("_words") - F.col("target")
        done = F.abs(over) <= F.greatest(F.col("target") * tolerance, F.lit(1e-6))
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.col("_slope")
        stepped = sums.select("*", done.alias("done"), low.alias("_low"), high.alias("_high"), newton.alias("_newton"))
        inside = (F.col("_newton") > F.col("_low")) & (F.col("_newton") < F.col("_high"))
        tilt = F.when(inside, F.col("_newton")).otherwise((F.col("_low") + F.col("_high")) / 2)
        stepped = stepped.select(
            "source",
            "target",
            "mean",
            F.when(F.col("done"), F.col("tilt")).otherwise(tilt).alias("tilt"),
            F.col("_low").alias("low"),
            F.col("_high").alias("high"),
            "done",
        )
        state = state.where("done").unionByName(stepped).checkpoint()
    return state.select("source", (F.col("tilt") / F.col("mean")).alias("tilt"))


def mix_sources(
    documents: DataFrame, weights: DataFrame, total: float = 1.5, most: int = 2, splits: int = 32, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (words; null counts
    as 0), ``weights`` a positive ``weight`` for each source, null included.
    Returns one row per document: ``doc_id, source, size, source_size,
    target, copies`` and the columns named in ``keep``.  Documents of sources
    without a weight are left out.
    Copies never exceed ``most``, and reruns give the same ones.  Repeated
    rows count each for itself.

    Equal sizes of one source are counted in ``splits`` parts, so that no
    task gets all rows of a large group of equal documents.
    """
    checkpoint_dir(documents.sparkSession)
    docs = documents.select(
        "doc_id",
        "source",
        F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")).alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(splits).cast("long")).alias("part"),
        *keep,
    ).checkpoint()
    cells = docs.groupBy("source", "size", "part").agg(F.count("*").alias("n")).checkpoint()
    sources = cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs")
    )
    weighed = sources.join(
        weights.select(F.col("source").alias("_of"), F.col("weight").cast("double").alias("weight")),
        F.col("source").eqNullSafe(F.col("_of")),
    ).drop("_of")
    targets = share_targets(weighed, total, most).checkpoint()
    tilts = source_tilts(cells, targets, most).withColumnRenamed("source", "_of")
    known = targets.join(tilts, F.col("source").eqNullSafe(F.col("_of"))).select(
        F.col("source").alias("_source"), "source_size", "target", "tilt"
    )
    # What earlier cells of the source leave over is carried to the next one.
    share = F.round(_rate(F.col("size"), F.col("tilt"), most) * UNIT).cast("decimal(20,0)")
    earlier = Window.partitionBy("_source").orderBy("_size", "_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_share").over(earlier), F.lit(0)) + UNIT // 2
    placed = (
        cells.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .select("_source", F.col("size").alias("_size"), F.col("part").alias("_part"), "n", "source_size", "target", (share * F.col("n")).alias("_share"))
        .withColumn("_before", before)
        .withColumn("_copies", (F.floor((F.col("_before") + F.col("_share")) / UNIT) - F.floor(F.col("_before") / UNIT)).cast("long"))
        .drop("_share", "_before")
    )
    placed = _corrected(placed.checkpoint(), most)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part"))
    nth = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    # The cell's copies are spread evenly over its documents.
    upto = F.expr("_copies * _nth div n - _copies * (_nth - 1) div n")
    return (
        docs.join(placed, same)
        .withColumn("_nth", nth)
        .select("doc_id", "source", "size", "source_size", "target", upto.cast("int").alias("copies"), *keep)
    )


def _corrected(placed: DataFrame, most: int, rounds: int = 4) -> DataFrame:
    """Brings each source closer to its target by one more or one less copy of a few documents.

    Rounding to whole copies can leave a source off by half its largest
    document.  Each round changes one document whose size is closest to what
    is missing or too much, as long as that helps.
    """
    for _ in range(rounds):
        off = placed.groupBy("_source").agg((F.max("target") - F.sum(F.col("_copies") * F.col("_size"))).alias("_off"))
        off = off.select(F.col("_source").alias("_of"), "_off")
        room = F.when(F.col("_off") > 0, F.col("_copies") < F.col("n") * most).otherwise(F.col("_copies") > 0)
        left = F.abs(F.abs("_off") - F.col("_size"))
        best = (
            placed.join(off, F.col("_source").eqNullSafe(F.col("_of")))
            .where(room & (left < F.abs("_off")))
            .groupBy("_of")
            .agg(F.min(F.struct(left.alias("left"), "_size", "_part")).alias("_best"), F.max(F.signum("_off")).cast("long").alias("_change"))
        )
        here = F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_size") == F.col("_best._size")) & (F.col("_part") == F.col("_best._part"))
        changed = placed.join(best, here, "left").withColumn("_copies", F.col("_copies") + F.coalesce("_change", F.lit(0)))
        placed = changed.select(placed.columns).checkpoint()
    return placed


def repeating_weights(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights for all sources in order of their code points, null last, repeating the given ones."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(w) for w in weights])
    return (
        documents.select("source").distinct().withColumn("weight", F.get(values, nth % len(weights)).cast("double"))
    )
