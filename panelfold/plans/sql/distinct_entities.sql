-- The distinct entity keys of April 2025's report.
WITH entities AS (
  SELECT DISTINCT c.code, c.name, v.sector
  FROM coverage_daily c LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  WHERE c.target_date BETWEEN '20250401' AND '20250430'
)
SELECT code, name, sector FROM entities
