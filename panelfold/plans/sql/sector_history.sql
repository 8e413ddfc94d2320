-- Each code's sectors over the valuation feed with first day, last day and day count.
SELECT code, sector, min(target_date) AS first_date, max(target_date) AS last_date,
       CAST(count(DISTINCT target_date) AS BIGINT) AS n_dates
FROM valuation_daily GROUP BY code, sector
