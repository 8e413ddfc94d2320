"""Reading side-by-side report sheets back into a long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfold.functions.text import q, sql_text
from panelfold.operators.enrich import LONG_COLUMNS
from panelfold.operators.periods import broadcast_if_small
from panelfold.sources.sinks import CSV_OPTIONS
from panelfold.spec import DATE, LINKS, RATING_SCHEMA, STANDARD_REPORT, ReportSpec


def _is_header(labels: list[str]) -> Column:
    """Whether a line's ``_cells`` include all ``labels``."""
    return F.coalesce(reduce(Column.__and__, [F.array_contains("_cells", x) for x in labels]), F.lit(False))


def _options(width: int) -> dict[str, str]:
    return {**CSV_OPTIONS, "header": "false", "multiLine": "true", "maxColumns": str(width + 1), "maxCharsPerColumn": "-1"}


def _rows_by_width(spark: SparkSession, sheets: str, column: str, heads: DataFrame) -> DataFrame:
    """All lines of the sheets, parsed: ``column`` and ``_cells``.

    Sheets of one width are read together.  A line with fewer cells than the
    reader expects costs it many times the work.
    """
    widths = heads.groupBy(column).agg(F.max(F.size("_cells")).alias("_width")).groupBy("_width").agg(F.collect_list(column)).collect()
    parts = []
    for width, names in sorted(widths) or [(1, [])]:
        cells = [f"_{i}" for i in range(width)]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*cells, column)])
        rows = spark.read.schema(schema).options(**_options(width)).csv(sheets).where(F.col(column).isin(names))
        parts.append(rows.select(column, F.array(*cells).alias("_cells")))
    return reduce(DataFrame.unionByName, parts)


def read_sheets(spark: SparkSession, sheets: str, column: str, spec: ReportSpec = STANDARD_REPORT) -> DataFrame:
    """The distinct long rows that report sheets under ``sheets`` (folders ``<column>=<name>``) show, typed.

    Each sheet's header tells which cells belong to which day and metric, so
    sheets may differ in days and in the order of their columns.  Empty cells
    are NULL, and rows without any metric are left out.
    """
    fixed = [spec.key_labels[k] for k in (spec.dates_column, *spec.keys)]
    lines = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in ("value", column)])).text(sheets)
    # Only header lines are parsed here, so that the sheets are parsed once.
    heads = lines.where(F.forall(F.array(*[F.lit(x) for x in fixed]), lambda x: F.col("value").contains(x))).checkpoint()
    width = heads.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    cells = [f"_{i}" for i in range(width)]
    parsed = heads.select(column, F.from_csv("value", ", ".join(f"{c} string" for c in cells), _options(width)).alias("_line")).checkpoint()
    heads = parsed.select(column, "_line.*").select(column, F.array_compact(F.array(*cells)).alias("_cells"))
    heads = heads.where(_is_header(fixed))

    labels = {m: f"{spec.block_label(m, '')}" for m in spec.metrics}
    metric = "CASE " + " ".join(f"WHEN startswith(label, {sql_text(t)}) THEN {sql_text(m)}" for m, t in labels.items()) + " END"
    day = "CASE " + " ".join(f"WHEN startswith(label, {sql_text(t)}) THEN substring(label, {len(t) + 1})" for t in labels.values()) + " END"
    places = heads.select(column, F.posexplode("_cells").alias("place", "label"))
    keys = [F.max(F.when(F.col("label") == spec.key_labels[k], F.col("place"))).alias(f"_{k}") for k in spec.keys]
    blocks = places.selectExpr(column, "place", f"{metric} AS metric", f"{day} AS {DATE}").where("metric IS NOT NULL")
    at = [F.max(F.when(F.col("metric") == m, F.col("place"))).alias(f"_{m}") for m in spec.metrics]
    layout = blocks.groupBy(column, DATE).agg(*at).join(places.groupBy(column).agg(*keys), column)

    whole = {f.name for f in RATING_SCHEMA.fields if isinstance(f.dataType, T.LongType)}
    values = [f"CAST(get(_cells, {q('_' + m)}) AS {'BIGINT' if m in whole else 'DOUBLE'}) AS {q(m)}" for m in spec.metrics]
    rows = _rows_by_width(spark, sheets, column, heads).where(~_is_header(fixed))
    shown = rows.join(broadcast_if_small(layout), column)
    long = shown.selectExpr(DATE, *[f"get(_cells, {q('_' + k)}) AS {q(k)}" for k in spec.keys], *values)
    return long.dropna("all", subset=list(spec.metrics)).select([c for c in LONG_COLUMNS if c not in LINKS]).distinct()
