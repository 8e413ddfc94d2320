-- Every covered security-day of April 2025 with its valuation and rating rows.
SELECT c.target_date, c.code, c.name, v.sector, v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n,
       v.earning_yield, m.rating, m.sales, m.profit, m.scale, m.cheap, m.growth, m.profitab, m.safety,
       m.risk, m.return_rate, m.liquidity, m.trend, m.forex, m.technical,
       c.url_a AS ref_url_1, c.url_b AS ref_url_2, c.url_c AS ref_url_3
FROM coverage_daily c
LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code
WHERE c.target_date BETWEEN '20250401' AND '20250430'
