-- The one-day report of 2025-04-07 as text, sorted by key with NULLs last.
WITH l AS (SELECT c.target_date, c.code, c.name, v.sector, v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n,
       v.earning_yield, m.rating, m.sales, m.profit, m.scale, m.cheap, m.growth, m.profitab, m.safety,
       m.risk, m.return_rate, m.liquidity, m.trend, m.forex, m.technical,
       c.url_a AS ref_url_1, c.url_b AS ref_url_2, c.url_c AS ref_url_3 FROM coverage_daily c
LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code WHERE c.target_date = '20250407'), links AS (
  SELECT code, url_a AS ref_url_1, url_b AS ref_url_2, url_c AS ref_url_3
  FROM coverage_daily
  WHERE target_date = '20250407'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY target_date DESC,
    url_a DESC NULLS LAST, url_b DESC NULLS LAST, url_c DESC NULLS LAST) = 1
)
SELECT '20250407' AS report_dates, l.code, l.name, l.sector,
       CASE WHEN l.price IS NULL OR isnan(l.price) THEN '' ELSE CAST(l.price AS VARCHAR) END AS price_20250407, CASE WHEN l.per IS NULL OR isnan(l.per) THEN '' ELSE CAST(l.per AS VARCHAR) END AS per_20250407, CASE WHEN l.yield_rate IS NULL OR isnan(l.yield_rate) THEN '' ELSE CAST(l.yield_rate AS VARCHAR) END AS yield_rate_20250407, CASE WHEN l.pbr IS NULL OR isnan(l.pbr) THEN '' ELSE CAST(l.pbr AS VARCHAR) END AS pbr_20250407, CASE WHEN l.roe_n IS NULL OR isnan(l.roe_n) THEN '' ELSE CAST(l.roe_n AS VARCHAR) END AS roe_n_20250407, CASE WHEN l.earning_yield IS NULL OR isnan(l.earning_yield) THEN '' ELSE CAST(l.earning_yield AS VARCHAR) END AS earning_yield_20250407, CASE WHEN l.rating IS NULL OR isnan(l.rating) THEN '' ELSE CAST(l.rating AS VARCHAR) END AS rating_20250407, coalesce(CAST(l.sales AS VARCHAR), '') AS sales_20250407, coalesce(CAST(l.profit AS VARCHAR), '') AS profit_20250407, coalesce(CAST(l.scale AS VARCHAR), '') AS scale_20250407, coalesce(CAST(l.cheap AS VARCHAR), '') AS cheap_20250407, coalesce(CAST(l.growth AS VARCHAR), '') AS growth_20250407, coalesce(CAST(l.profitab AS VARCHAR), '') AS profitab_20250407, coalesce(CAST(l.safety AS VARCHAR), '') AS safety_20250407, coalesce(CAST(l.risk AS VARCHAR), '') AS risk_20250407, coalesce(CAST(l.return_rate AS VARCHAR), '') AS return_rate_20250407, coalesce(CAST(l.liquidity AS VARCHAR), '') AS liquidity_20250407, coalesce(CAST(l.trend AS VARCHAR), '') AS trend_20250407, coalesce(CAST(l.forex AS VARCHAR), '') AS forex_20250407, coalesce(CAST(l.technical AS VARCHAR), '') AS technical_20250407,
       k.ref_url_1, k.ref_url_2, k.ref_url_3
FROM l LEFT JOIN links k ON k.code IS NOT DISTINCT FROM l.code
ORDER BY l.code NULLS LAST, l.name NULLS LAST, l.sector NULLS LAST
