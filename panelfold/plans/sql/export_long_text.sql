-- April 2025's long rows as text, sorted by day and key with NULLs last.
WITH l AS (SELECT c.target_date, c.code, c.name, v.sector, v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n,
       v.earning_yield, m.rating, m.sales, m.profit, m.scale, m.cheap, m.growth, m.profitab, m.safety,
       m.risk, m.return_rate, m.liquidity, m.trend, m.forex, m.technical,
       c.url_a AS ref_url_1, c.url_b AS ref_url_2, c.url_c AS ref_url_3 FROM coverage_daily c
LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code WHERE c.target_date BETWEEN '20250401' AND '20250430')
SELECT coalesce(l.target_date, '') AS target_date, coalesce(l.code, '') AS code, coalesce(l.name, '') AS name,
       coalesce(l.sector, '') AS sector,
       CASE WHEN l.price IS NULL OR isnan(l.price) THEN '' ELSE CAST(l.price AS VARCHAR) END AS price, CASE WHEN l.per IS NULL OR isnan(l.per) THEN '' ELSE CAST(l.per AS VARCHAR) END AS per, CASE WHEN l.yield_rate IS NULL OR isnan(l.yield_rate) THEN '' ELSE CAST(l.yield_rate AS VARCHAR) END AS yield_rate, CASE WHEN l.pbr IS NULL OR isnan(l.pbr) THEN '' ELSE CAST(l.pbr AS VARCHAR) END AS pbr, CASE WHEN l.roe_n IS NULL OR isnan(l.roe_n) THEN '' ELSE CAST(l.roe_n AS VARCHAR) END AS roe_n, CASE WHEN l.earning_yield IS NULL OR isnan(l.earning_yield) THEN '' ELSE CAST(l.earning_yield AS VARCHAR) END AS earning_yield, CASE WHEN l.rating IS NULL OR isnan(l.rating) THEN '' ELSE CAST(l.rating AS VARCHAR) END AS rating, coalesce(CAST(l.sales AS VARCHAR), '') AS sales, coalesce(CAST(l.profit AS VARCHAR), '') AS profit, coalesce(CAST(l.scale AS VARCHAR), '') AS scale, coalesce(CAST(l.cheap AS VARCHAR), '') AS cheap, coalesce(CAST(l.growth AS VARCHAR), '') AS growth, coalesce(CAST(l.profitab AS VARCHAR), '') AS profitab, coalesce(CAST(l.safety AS VARCHAR), '') AS safety, coalesce(CAST(l.risk AS VARCHAR), '') AS risk, coalesce(CAST(l.return_rate AS VARCHAR), '') AS return_rate, coalesce(CAST(l.liquidity AS VARCHAR), '') AS liquidity, coalesce(CAST(l.trend AS VARCHAR), '') AS trend, coalesce(CAST(l.forex AS VARCHAR), '') AS forex, coalesce(CAST(l.technical AS VARCHAR), '') AS technical,
       coalesce(l.ref_url_1, '') AS ref_url_1, coalesce(l.ref_url_2, '') AS ref_url_2,
       coalesce(l.ref_url_3, '') AS ref_url_3
FROM l
ORDER BY l.target_date NULLS LAST, l.code NULLS LAST, l.name NULLS LAST, l.sector NULLS LAST
