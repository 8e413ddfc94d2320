-- Per coverage day: distinct covered codes and how many each feed delivered.
WITH k AS (SELECT DISTINCT target_date, code FROM coverage_daily),
v AS (SELECT DISTINCT target_date, code FROM valuation_daily WHERE code IS NOT NULL),
r AS (SELECT DISTINCT target_date, code FROM rating_daily WHERE code IS NOT NULL)
SELECT k.target_date, CAST(count(k.code) AS BIGINT) AS spine_codes,
       CAST(count(v.code) AS BIGINT) AS with_valuation, CAST(count(r.code) AS BIGINT) AS with_rating
FROM k
LEFT JOIN v ON v.target_date = k.target_date AND v.code = k.code
LEFT JOIN r ON r.target_date = k.target_date AND r.code = k.code
GROUP BY k.target_date
