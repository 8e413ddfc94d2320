-- Coverage days of April 2025, oldest first.
SELECT DISTINCT target_date FROM coverage_daily
WHERE target_date BETWEEN '20250401' AND '20250430'
ORDER BY target_date
