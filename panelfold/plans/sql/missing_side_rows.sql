-- Covered keys of April 2025 lacking a valuation or a rating row.
WITH k AS (
  SELECT DISTINCT target_date, code FROM coverage_daily WHERE target_date BETWEEN '20250401' AND '20250430'
), v AS (SELECT DISTINCT target_date, code FROM valuation_daily WHERE code IS NOT NULL),
r AS (SELECT DISTINCT target_date, code FROM rating_daily WHERE code IS NOT NULL),
f AS (
  SELECT k.target_date, k.code, v.code IS NOT NULL AS has_valuation, r.code IS NOT NULL AS has_rating
  FROM k
  LEFT JOIN v ON v.target_date = k.target_date AND v.code = k.code
  LEFT JOIN r ON r.target_date = k.target_date AND r.code = k.code
)
SELECT target_date, code, has_valuation, has_rating FROM f WHERE NOT (has_valuation AND has_rating)
