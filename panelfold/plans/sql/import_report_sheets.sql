-- Distinct covered security-days with any figure, for the days of the monthly reports; NaN and empty text are NULL.
WITH months AS (
  SELECT DISTINCT substr(target_date, 1, 6) AS month FROM coverage_daily
  WHERE regexp_full_match(target_date, '[0-9]{8}') AND target_date NOT LIKE '0000%' AND try_strptime(target_date, '%Y%m%d') IS NOT NULL
), days AS (
  SELECT DISTINCT target_date FROM coverage_daily JOIN months
    ON target_date BETWEEN month || '01' AND strftime(last_day(CAST(strptime(month || '01', '%Y%m%d') AS DATE)), '%Y%m%d')
), long AS (
  SELECT DISTINCT c.target_date, nullif(c.code, '') AS code, nullif(c.name, '') AS name, nullif(v.sector, '') AS sector, CASE WHEN NOT isnan(v.price) THEN v.price END AS price, CASE WHEN NOT isnan(v.per) THEN v.per END AS per, CASE WHEN NOT isnan(v.yield_rate) THEN v.yield_rate END AS yield_rate, CASE WHEN NOT isnan(v.pbr) THEN v.pbr END AS pbr, CASE WHEN NOT isnan(v.roe) THEN v.roe END AS roe_n, CASE WHEN NOT isnan(v.earning_yield) THEN v.earning_yield END AS earning_yield, CASE WHEN NOT isnan(m.rating) THEN m.rating END AS rating, m.sales, m.profit, m.scale, m.cheap, m.growth, m.profitab, m.safety, m.risk, m.return_rate, m.liquidity, m.trend, m.forex, m.technical
  FROM coverage_daily c
  LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code
  WHERE c.target_date IN (SELECT target_date FROM days)
)
SELECT * FROM long WHERE coalesce(CAST(price AS DOUBLE), CAST(per AS DOUBLE), CAST(yield_rate AS DOUBLE), CAST(pbr AS DOUBLE), CAST(roe_n AS DOUBLE), CAST(earning_yield AS DOUBLE), CAST(rating AS DOUBLE), CAST(sales AS DOUBLE), CAST(profit AS DOUBLE), CAST(scale AS DOUBLE), CAST(cheap AS DOUBLE), CAST(growth AS DOUBLE), CAST(profitab AS DOUBLE), CAST(safety AS DOUBLE), CAST(risk AS DOUBLE), CAST(return_rate AS DOUBLE), CAST(liquidity AS DOUBLE), CAST(trend AS DOUBLE), CAST(forex AS DOUBLE), CAST(technical AS DOUBLE)) IS NOT NULL
