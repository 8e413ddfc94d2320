-- Codes of April 2025 whose newest day is older than the period's newest day.
WITH p AS (SELECT * FROM coverage_daily WHERE target_date BETWEEN '20250401' AND '20250430')
SELECT code, max(target_date) AS last_date FROM p GROUP BY code
HAVING max(target_date) < (SELECT max(target_date) FROM p)
