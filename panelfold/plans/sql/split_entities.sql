-- Codes of April 2025 split over several report keys.
WITH e AS (
  SELECT DISTINCT c.code, c.name, v.sector
  FROM coverage_daily c LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  WHERE c.target_date BETWEEN '20250401' AND '20250430'
)
SELECT code, CAST(count(*) AS BIGINT) AS n_keys,
       CAST(count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_names,
       CAST(count(DISTINCT sector) + max(CASE WHEN sector IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_sectors,
       bool_or(sector IS NULL) AS null_sector
FROM e GROUP BY code HAVING count(*) > 1
