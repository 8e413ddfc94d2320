-- Report keys of April 2025 that repeated rows multiply.
WITH long_keys AS (
  SELECT c.target_date, c.code, c.name, v.sector
  FROM coverage_daily c
  LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code
), key_days AS (
  SELECT target_date, code, name, sector, count(*) AS n FROM long_keys GROUP BY ALL
)
SELECT code, name, sector, TRY_CAST(product(n) AS BIGINT) AS n_rows
FROM key_days WHERE target_date BETWEEN '20250401' AND '20250430'
GROUP BY code, name, sector HAVING product(n) > 1
