-- Per covered day: rows of its one-day report.
SELECT c.target_date, count(*) AS n_rows
FROM coverage_daily c
LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code
GROUP BY c.target_date
