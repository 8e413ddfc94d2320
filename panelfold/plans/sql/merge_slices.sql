-- 2025-04-02 and 2025-04-01 side by side on the entity key, every pairing of rows.
WITH a AS (SELECT c.target_date, c.code, c.name, v.sector, v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n,
       v.earning_yield, m.rating, m.sales, m.profit, m.scale, m.cheap, m.growth, m.profitab, m.safety,
       m.risk, m.return_rate, m.liquidity, m.trend, m.forex, m.technical,
       c.url_a AS ref_url_1, c.url_b AS ref_url_2, c.url_c AS ref_url_3 FROM coverage_daily c
LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code WHERE c.target_date = '20250402'),
b AS (SELECT c.target_date, c.code, c.name, v.sector, v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n,
       v.earning_yield, m.rating, m.sales, m.profit, m.scale, m.cheap, m.growth, m.profitab, m.safety,
       m.risk, m.return_rate, m.liquidity, m.trend, m.forex, m.technical,
       c.url_a AS ref_url_1, c.url_b AS ref_url_2, c.url_c AS ref_url_3 FROM coverage_daily c
LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code WHERE c.target_date = '20250401')
SELECT coalesce(a.code, b.code) AS code, coalesce(a.name, b.name) AS name, coalesce(a.sector, b.sector) AS sector,
       a.price AS price_20250402, a.per AS per_20250402, a.yield_rate AS yield_rate_20250402, a.pbr AS pbr_20250402, a.roe_n AS roe_n_20250402, a.earning_yield AS earning_yield_20250402, a.rating AS rating_20250402, a.sales AS sales_20250402, a.profit AS profit_20250402, a.scale AS scale_20250402, a.cheap AS cheap_20250402, a.growth AS growth_20250402, a.profitab AS profitab_20250402, a.safety AS safety_20250402, a.risk AS risk_20250402, a.return_rate AS return_rate_20250402, a.liquidity AS liquidity_20250402, a.trend AS trend_20250402, a.forex AS forex_20250402, a.technical AS technical_20250402,
       b.price AS price_20250401, b.per AS per_20250401, b.yield_rate AS yield_rate_20250401, b.pbr AS pbr_20250401, b.roe_n AS roe_n_20250401, b.earning_yield AS earning_yield_20250401, b.rating AS rating_20250401, b.sales AS sales_20250401, b.profit AS profit_20250401, b.scale AS scale_20250401, b.cheap AS cheap_20250401, b.growth AS growth_20250401, b.profitab AS profitab_20250401, b.safety AS safety_20250401, b.risk AS risk_20250401, b.return_rate AS return_rate_20250401, b.liquidity AS liquidity_20250401, b.trend AS trend_20250401, b.forex AS forex_20250401, b.technical AS technical_20250401
FROM a FULL JOIN b
  ON a.code IS NOT DISTINCT FROM b.code AND a.name IS NOT DISTINCT FROM b.name
 AND a.sector IS NOT DISTINCT FROM b.sector
