-- Each code's names over the whole spine with first day, last day and day count.
SELECT code, name, min(target_date) AS first_date, max(target_date) AS last_date,
       CAST(count(DISTINCT target_date) AS BIGINT) AS n_dates
FROM coverage_daily GROUP BY code, name
