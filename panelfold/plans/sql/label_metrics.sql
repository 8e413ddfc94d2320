-- The long rows of 2025-04-01 with metrics named by day.
SELECT code, name, sector, price AS price_20250401, per AS per_20250401, yield_rate AS yield_rate_20250401, pbr AS pbr_20250401, roe_n AS roe_n_20250401, earning_yield AS earning_yield_20250401, rating AS rating_20250401, sales AS sales_20250401, profit AS profit_20250401, scale AS scale_20250401, cheap AS cheap_20250401, growth AS growth_20250401, profitab AS profitab_20250401, safety AS safety_20250401, risk AS risk_20250401, return_rate AS return_rate_20250401, liquidity AS liquidity_20250401, trend AS trend_20250401, forex AS forex_20250401, technical AS technical_20250401
FROM (SELECT c.target_date, c.code, c.name, v.sector, v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n,
       v.earning_yield, m.rating, m.sales, m.profit, m.scale, m.cheap, m.growth, m.profitab, m.safety,
       m.risk, m.return_rate, m.liquidity, m.trend, m.forex, m.technical,
       c.url_a AS ref_url_1, c.url_b AS ref_url_2, c.url_c AS ref_url_3 FROM coverage_daily c
LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code WHERE c.target_date = '20250401')
