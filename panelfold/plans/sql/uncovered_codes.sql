-- Valuation codes that never appear in the coverage spine.
SELECT code, min(target_date) AS first_date, max(target_date) AS last_date, CAST(count(*) AS BIGINT) AS n_rows
FROM valuation_daily v
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coverage_daily c WHERE c.code = v.code)
GROUP BY code
