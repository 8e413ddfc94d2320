"""Declared tables and the report layout.

The three snapshot tables share a date column (``target_date``, ``yyyyMMdd``
text) and a security code.  The coverage table is the spine: only its
security-days reach a report.  The valuation and rating tables are side
tables joined onto the spine by ``(target_date, code)``.

A report is laid out from a :class:`ReportSpec`.  :data:`STANDARD_REPORT` is
the layout of the side-by-side securities report: twenty metrics per date,
each labelled in Japanese for the spreadsheet header.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DATE = "target_date"
CODE = "code"

COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("target_date", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url_a", T.StringType()),
        T.StructField("url_b", T.StringType()),
        T.StructField("url_c", T.StringType()),
    ]
)

VALUATION_SCHEMA = T.StructType(
    [
        T.StructField("target_date", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("per", T.DoubleType()),
        T.StructField("yield_rate", T.DoubleType()),
        T.StructField("pbr", T.DoubleType()),
        T.StructField("roe", T.DoubleType()),
        T.StructField("earning_yield", T.DoubleType()),
    ]
)

RATING_SCORES = [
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
]

RATING_SCHEMA = T.StructType(
    [
        T.StructField("target_date", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("sales", T.LongType()),
        T.StructField("profit", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in RATING_SCORES]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("sheet", T.StringType()),
    ]
)

# The delivery log of the snapshot tables: one row per stored snapshot row.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("target_date", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Declared schema of each snapshot table, by table name.
SNAPSHOT_SCHEMAS = {
    "coverage_daily": COVERAGE_SCHEMA,
    "valuation_daily": VALUATION_SCHEMA,
    "rating_daily": RATING_SCHEMA,
}

# The twenty report metrics in output order, each with its display label.
# Labels are the spreadsheet header text; the parentheses are full-width.
METRIC_LABELS = {
    "price": "株価",
    "per": "予想PER",
    "yield_rate": "予想配当利回り",
    "pbr": "PBR（実績）",
    "roe_n": "ROE（予想）",
    "earning_yield": "株式益回り（予想）",
    "rating": "レーティング",
    "sales": "売上高予想",
    "profit": "経常利益予想",
    "scale": "規模",
    "cheap": "割安度",
    "growth": "成長",
    "profitab": "収益性",
    "safety": "安全性",
    "risk": "リスク",
    "return_rate": "リターン",
    "liquidity": "流動性",
    "trend": "トレンド",
    "forex": "為替",
    "technical": "テクニカル",
}

METRICS = list(METRIC_LABELS)

# Header text of the fixed report columns: dates, code, company name, sector.
KEY_LABELS = {"report_dates": "日付", "code": "コード", "name": "企業名", "sector": "セクター"}

LINKS = ["ref_url_1", "ref_url_2", "ref_url_3"]


@dataclass(frozen=True)
class ReportSpec:
    """How a long snapshot frame becomes a wide report.

    ``keys`` identify a report row, ``metrics`` are spread into one block per
    date, ``latest`` columns are taken from each ``latest_key``'s newest row,
    and ``labels`` name metric blocks and key columns in written headers.
    """

    date: str = DATE
    keys: tuple[str, ...] = ("code", "name", "sector")
    metrics: tuple[str, ...] = tuple(METRICS)
    latest_key: str = CODE
    latest: tuple[str, ...] = tuple(LINKS)
    dates_column: str = "report_dates"
    metric_labels: dict[str, str] = field(default_factory=lambda: dict(METRIC_LABELS))
    key_labels: dict[str, str] = field(default_factory=lambda: dict(KEY_LABELS))

    def block_name(self, metric: str, day: str) -> str:
        """Column name of one metric on one day in a report frame."""
        return f"{metric}_{day}"

    def block_label(self, metric: str, day: str) -> str:
        """Header text of one metric on one day; unlabelled metrics keep their name."""
        return f"{self.metric_labels.get(metric, metric)}_{day}"

    def report_columns(self, days: list[str], metrics: list[str] | None = None) -> list[str]:
        """Column names of a report over ``days`` (newest first)."""
        metrics = list(self.metrics if metrics is None else metrics)
        blocks = [self.block_name(m, d) for d in days for m in metrics]
        return [self.dates_column, *self.keys, *blocks, *self.latest]

    def header(self, days: list[str], metrics: list[str] | None = None) -> dict[str, str]:
        """Map from report column name to written header text."""
        metrics = list(self.metrics if metrics is None else metrics)
        names = {c: self.key_labels.get(c, c) for c in [self.dates_column, *self.keys, *self.latest]}
        for d in days:
            for m in metrics:
                names[self.block_name(m, d)] = self.block_label(m, d)
        return names

    def width(self, n_dates: int) -> int:
        """Number of report columns for ``n_dates`` dates; no dates means no report."""
        return self.fixed_width + len(self.metrics) * n_dates if n_dates else 0

    @property
    def fixed_width(self) -> int:
        """Number of report columns besides the metric blocks."""
        return 1 + len(self.keys) + len(self.latest)


STANDARD_REPORT = ReportSpec()
