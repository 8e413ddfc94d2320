-- Invalid yyyyMMdd date values per table with their row counts.
WITH d AS (
  SELECT 'coverage_daily' AS source, target_date FROM coverage_daily
  UNION ALL SELECT 'valuation_daily', target_date FROM valuation_daily
  UNION ALL SELECT 'rating_daily', target_date FROM rating_daily
)
SELECT source, target_date, CAST(count(*) AS BIGINT) AS n_rows
FROM d
WHERE NOT coalesce(regexp_full_match(target_date, '[0-9]{8}') AND substr(target_date, 1, 4) <> '0000'
                   AND try_strptime(target_date, '%Y%m%d') IS NOT NULL, false)
GROUP BY source, target_date
