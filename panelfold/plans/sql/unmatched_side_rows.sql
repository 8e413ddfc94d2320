-- Side rows of April 2025 that no coverage row picks up, per key.
WITH cov AS (
  SELECT DISTINCT target_date, code FROM coverage_daily
  WHERE target_date BETWEEN '20250401' AND '20250430' AND code IS NOT NULL
), side AS (
  SELECT 'valuation_daily' AS source, target_date, code FROM valuation_daily
  WHERE target_date BETWEEN '20250401' AND '20250430'
  UNION ALL
  SELECT 'rating_daily', target_date, code FROM rating_daily
  WHERE target_date BETWEEN '20250401' AND '20250430'
)
SELECT source, target_date, code, CAST(count(*) AS BIGINT) AS n_rows
FROM side s
WHERE NOT EXISTS (SELECT 1 FROM cov c WHERE c.target_date = s.target_date AND c.code = s.code)
GROUP BY source, target_date, code
