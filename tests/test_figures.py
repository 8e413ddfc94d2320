"""Level shifts and sector ranges against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from panelfold.plans import figures
from panelfold.plans import jobs
from panelfold.spec import REQUEST_SCHEMA, VALUATION_SCHEMA
from tests.conftest import duck, tables_dir


def least_cost(values: np.ndarray, penalty: float) -> float:
    best = [0.0]
    for n in range(1, len(values) + 1):
        best.append(min(best[s] + ((values[s:n] - values[s:n].mean()) ** 2).sum() + penalty for s in range(n)))
    return best[-1]


def test_segments_cost_least():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 60, 120):
        values = rng.normal(0, 0.6, n) + np.repeat(rng.normal(0, 2, n // 10 + 1), 10)[:n]
        ends = figures.level_segments(values, 2.0)
        assert ends[-1] == n and ends == sorted(set(ends))
        cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 2 for a, b in zip([0, *ends], ends))
        assert cost == pytest.approx(least_cost(values, 2.0))


def test_price_level_shifts(spark):
    start = dt.date(2025, 1, 1)
    price = lambda i: 1000.0 if i < 20 else 100.0  # a split that prices weren't adjusted for
    rows = [((start + dt.timedelta(i)).strftime("%Y%m%d"), "A", price(i)) for i in range(40)]
    rows += [("20250101", "A", 1000.0), ("2025-01-02", "A", 1000.0), ("20250101", None, 5.0), ("20250101", "B", float("inf")), ("20250101", "B", 0.0)]
    rows += [("20250101", "C", 1.0), ("20250101", "C", 3.0), ("20250101", "C", 3.0)]
    df = spark.createDataFrame([(d, c, None, p, *[None] * 5) for d, c, p in rows], VALUATION_SCHEMA)
    found = sorted((r.code, r.first_date, r.last_date, r.n_days, round(r.level, 6)) for r in figures.price_level_shifts(df).collect())
    assert found == [("A", "20250101", "20250120", 20, 1000.0), ("A", "20250121", "20250209", 20, 100.0), ("C", "20250101", "20250101", 1, 2.0)]
    assert figures.price_level_shifts(df.limit(0)).count() == 0


def test_sector_ranges_are_within_one_percent_of_their_rank(spark, data_root):
    folder = tables_dir(data_root, "sf0.01")
    found = jobs.sector_ranges_per_request(spark, folder).collect()
    con = duck(folder)
    for period in {(r.start_date, r.end_date) for r in found}:
        low, high = (d.strftime("%Y%m%d") for d in period)
        table = con.execute("SELECT sector, per, yield_rate, pbr, roe AS roe_n, earning_yield FROM valuation_daily WHERE target_date BETWEEN ? AND ?", [low, high]).df()
        expected = {}
        for metric in figures.RATIOS.values():
            for sector, group in table.groupby("sector", dropna=False)[metric]:
                if group.notna().any():
                    expected[sector if isinstance(sector, str) else None, metric] = group.dropna().to_numpy()
        rows = {(r.sector, r.metric): r for r in found if (r.start_date, r.end_date) == period}
        assert rows.keys() == expected.keys()
        for key, values in expected.items():
            assert rows[key].n_values == len(values)
            for p, estimate in ((0.25, rows[key].q1), (0.5, rows[key].median), (0.75, rows[key].q3)):
                assert (values <= estimate).sum() >= (p - 0.01) * len(values) and (values >= estimate).sum() >= (0.99 - p) * len(values)


def test_sector_ranges_of_odd_rows(spark):
    rows = [("20250101", None, None, None, 1.0), ("2025010x", "A", None, None, 3.0), ("20250102", "A", None, None, math.nan)]
    df = spark.createDataFrame([(*r, *[None] * 4) for r in rows], VALUATION_SCHEMA)
    asked = spark.createDataFrame([(1, None, None, "20250101-0102", "s"), (2, None, None, "20250101-0102", "s"), (3, None, None, "x", "s")], REQUEST_SCHEMA)
    (row,) = figures.sector_ranges(asked, df).collect()
    assert (row.sector, row.metric, row.n_values, row.q1, row.q3) == (None, "per", 1, 1.0, 1.0)


def test_sector_ranges_copy_no_summary_for_overlapping_periods(spark):
    # 12 days of 40 values; each period is checked against its own values.
    rows = [(f"202501{d:02d}", str(i), "S", None, float((i * 37 + d * 11) % 480)) for d in range(1, 13) for i in range(40)]
    df = spark.createDataFrame([(*r, *[None] * 4) for r in rows], VALUATION_SCHEMA)
    spans = [(a, b) for a in range(1, 13) for b in range(a, 13)]
    asked = spark.createDataFrame([(n, None, None, f"202501{a:02d}-01{b:02d}", "s") for n, (a, b) in enumerate(spans)], REQUEST_SCHEMA)
    result = figures.sector_ranges(asked, df)
    found = {(r.start_date.day, r.end_date.day): r for r in result.collect()}
    assert sorted(found) == spans
    for (a, b), row in found.items():
        values = [v for d, _, _, _, v in rows if a <= int(d[6:]) <= b]
        assert row.n_values == len(values)
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert sum(v <= estimate for v in values) >= (p - 0.01) * len(values)
            assert sum(v >= estimate for v in values) >= (0.99 - p) * len(values)
    # Summaries are merged where they lie, not joined with every period first.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "kll_merge" not in plan and "CoGroup" in plan
