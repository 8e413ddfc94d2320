-- Panel figures whose distinct values per day, code and metric differ without the rows stored since the last build.
WITH log AS (
  SELECT *, row_number() OVER (PARTITION BY feed, target_date, code ORDER BY arrived_at DESC) AS nth FROM feed_arrivals WHERE arrived_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
), c AS (
  SELECT t.*, a.arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY target_date, code ORDER BY name NULLS FIRST, url_a NULLS FIRST, url_b NULLS FIRST, url_c NULLS FIRST) AS nth FROM coverage_daily
  ) t LEFT JOIN log a ON a.feed = 'coverage_daily' AND a.target_date = t.target_date AND a.code IS NOT DISTINCT FROM t.code AND a.nth = t.nth
), v AS (
  SELECT t.*, a.arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY target_date, code ORDER BY sector NULLS FIRST, price NULLS FIRST, per NULLS FIRST, yield_rate NULLS FIRST, pbr NULLS FIRST, roe NULLS FIRST, earning_yield NULLS FIRST) AS nth FROM valuation_daily
  ) t LEFT JOIN log a ON a.feed = 'valuation_daily' AND a.target_date = t.target_date AND a.code IS NOT DISTINCT FROM t.code AND a.nth = t.nth
), rated AS (
  SELECT t.*, a.arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY target_date, code ORDER BY rating NULLS FIRST, sales NULLS FIRST, profit NULLS FIRST, scale NULLS FIRST, cheap NULLS FIRST, growth NULLS FIRST, profitab NULLS FIRST, safety NULLS FIRST, risk NULLS FIRST, return_rate NULLS FIRST, liquidity NULLS FIRST, trend NULLS FIRST, forex NULLS FIRST, technical NULLS FIRST) AS nth FROM rating_daily
  ) t LEFT JOIN log a ON a.feed = 'rating_daily' AND a.target_date = t.target_date AND a.code IS NOT DISTINCT FROM t.code AND a.nth = t.nth
), cells AS (
  SELECT c.target_date, c.code, true AS old, unnest([
    {'metric': 'price', 'n': CAST(v.price AS DOUBLE), 'text': CAST(v.price AS VARCHAR)}, {'metric': 'per', 'n': CAST(v.per AS DOUBLE), 'text': CAST(v.per AS VARCHAR)}, {'metric': 'yield_rate', 'n': CAST(v.yield_rate AS DOUBLE), 'text': CAST(v.yield_rate AS VARCHAR)}, {'metric': 'pbr', 'n': CAST(v.pbr AS DOUBLE), 'text': CAST(v.pbr AS VARCHAR)}, {'metric': 'roe_n', 'n': CAST(v.roe AS DOUBLE), 'text': CAST(v.roe AS VARCHAR)}, {'metric': 'earning_yield', 'n': CAST(v.earning_yield AS DOUBLE), 'text': CAST(v.earning_yield AS VARCHAR)}, {'metric': 'rating', 'n': CAST(m.rating AS DOUBLE), 'text': CAST(m.rating AS VARCHAR)}, {'metric': 'sales', 'n': CAST(m.sales AS DOUBLE), 'text': CAST(m.sales AS VARCHAR)}, {'metric': 'profit', 'n': CAST(m.profit AS DOUBLE), 'text': CAST(m.profit AS VARCHAR)}, {'metric': 'scale', 'n': CAST(m.scale AS DOUBLE), 'text': CAST(m.scale AS VARCHAR)}, {'metric': 'cheap', 'n': CAST(m.cheap AS DOUBLE), 'text': CAST(m.cheap AS VARCHAR)}, {'metric': 'growth', 'n': CAST(m.growth AS DOUBLE), 'text': CAST(m.growth AS VARCHAR)}, {'metric': 'profitab', 'n': CAST(m.profitab AS DOUBLE), 'text': CAST(m.profitab AS VARCHAR)}, {'metric': 'safety', 'n': CAST(m.safety AS DOUBLE), 'text': CAST(m.safety AS VARCHAR)}, {'metric': 'risk', 'n': CAST(m.risk AS DOUBLE), 'text': CAST(m.risk AS VARCHAR)}, {'metric': 'return_rate', 'n': CAST(m.return_rate AS DOUBLE), 'text': CAST(m.return_rate AS VARCHAR)}, {'metric': 'liquidity', 'n': CAST(m.liquidity AS DOUBLE), 'text': CAST(m.liquidity AS VARCHAR)}, {'metric': 'trend', 'n': CAST(m.trend AS DOUBLE), 'text': CAST(m.trend AS VARCHAR)}, {'metric': 'forex', 'n': CAST(m.forex AS DOUBLE), 'text': CAST(m.forex AS VARCHAR)}, {'metric': 'technical', 'n': CAST(m.technical AS DOUBLE), 'text': CAST(m.technical AS VARCHAR)}
  ]) AS x
  FROM c LEFT JOIN v ON v.target_date = c.target_date AND v.code = c.code AND v.arrived_at IS NULL
  LEFT JOIN rated m ON m.target_date = c.target_date AND m.code = c.code AND m.arrived_at IS NULL
  WHERE c.target_date < '20250601' AND c.arrived_at IS NULL
  UNION ALL
  SELECT c.target_date, c.code, false AS old, unnest([
    {'metric': 'price', 'n': CAST(v.price AS DOUBLE), 'text': CAST(v.price AS VARCHAR)}, {'metric': 'per', 'n': CAST(v.per AS DOUBLE), 'text': CAST(v.per AS VARCHAR)}, {'metric': 'yield_rate', 'n': CAST(v.yield_rate AS DOUBLE), 'text': CAST(v.yield_rate AS VARCHAR)}, {'metric': 'pbr', 'n': CAST(v.pbr AS DOUBLE), 'text': CAST(v.pbr AS VARCHAR)}, {'metric': 'roe_n', 'n': CAST(v.roe AS DOUBLE), 'text': CAST(v.roe AS VARCHAR)}, {'metric': 'earning_yield', 'n': CAST(v.earning_yield AS DOUBLE), 'text': CAST(v.earning_yield AS VARCHAR)}, {'metric': 'rating', 'n': CAST(m.rating AS DOUBLE), 'text': CAST(m.rating AS VARCHAR)}, {'metric': 'sales', 'n': CAST(m.sales AS DOUBLE), 'text': CAST(m.sales AS VARCHAR)}, {'metric': 'profit', 'n': CAST(m.profit AS DOUBLE), 'text': CAST(m.profit AS VARCHAR)}, {'metric': 'scale', 'n': CAST(m.scale AS DOUBLE), 'text': CAST(m.scale AS VARCHAR)}, {'metric': 'cheap', 'n': CAST(m.cheap AS DOUBLE), 'text': CAST(m.cheap AS VARCHAR)}, {'metric': 'growth', 'n': CAST(m.growth AS DOUBLE), 'text': CAST(m.growth AS VARCHAR)}, {'metric': 'profitab', 'n': CAST(m.profitab AS DOUBLE), 'text': CAST(m.profitab AS VARCHAR)}, {'metric': 'safety', 'n': CAST(m.safety AS DOUBLE), 'text': CAST(m.safety AS VARCHAR)}, {'metric': 'risk', 'n': CAST(m.risk AS DOUBLE), 'text': CAST(m.risk AS VARCHAR)}, {'metric': 'return_rate', 'n': CAST(m.return_rate AS DOUBLE), 'text': CAST(m.return_rate AS VARCHAR)}, {'metric': 'liquidity', 'n': CAST(m.liquidity AS DOUBLE), 'text': CAST(m.liquidity AS VARCHAR)}, {'metric': 'trend', 'n': CAST(m.trend AS DOUBLE), 'text': CAST(m.trend AS VARCHAR)}, {'metric': 'forex', 'n': CAST(m.forex AS DOUBLE), 'text': CAST(m.forex AS VARCHAR)}, {'metric': 'technical', 'n': CAST(m.technical AS DOUBLE), 'text': CAST(m.technical AS VARCHAR)}
  ]) AS x
  FROM c LEFT JOIN v ON v.target_date = c.target_date AND v.code = c.code
  LEFT JOIN rated m ON m.target_date = c.target_date AND m.code = c.code
  WHERE c.target_date < '20250601'
), shown AS (
  SELECT DISTINCT target_date, code, old, x.metric AS metric, x.n AS n, x.text AS text FROM cells WHERE x.n IS NOT NULL AND NOT isnan(x.n)
), sets AS (
  SELECT target_date, code, metric,
    coalesce(list(text ORDER BY n) FILTER (old), []) AS old_values, coalesce(list(text ORDER BY n) FILTER (NOT old), []) AS new_values
  FROM shown GROUP BY ALL
)
SELECT * FROM sets WHERE old_values <> new_values
