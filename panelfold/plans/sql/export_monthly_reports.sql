-- Per calendar month with valid covered days: dates, report rows and columns.
WITH spine_dates AS (SELECT DISTINCT target_date FROM coverage_daily), long_keys AS (
  SELECT c.target_date, c.code, c.name, v.sector
  FROM coverage_daily c
  LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code
), key_days AS (
  SELECT target_date, code, name, sector, count(*) AS n FROM long_keys GROUP BY ALL
),
months AS (
  SELECT DISTINCT substr(target_date, 1, 6) AS month FROM spine_dates WHERE coalesce(regexp_full_match(target_date, '[0-9]{8}') AND substr(target_date, 1, 4) <> '0000' AND try_strptime(target_date, '%Y%m%d') IS NOT NULL, false)
), bounds AS (
  SELECT month, month || '01' AS lo,
         strftime(last_day(CAST(strptime(month || '01', '%Y%m%d') AS DATE)), '%Y%m%d') AS hi
  FROM months
), m_dates AS (
  SELECT b.month, CAST(count(*) AS BIGINT) AS n_dates FROM bounds b
  JOIN spine_dates d ON d.target_date BETWEEN b.lo AND b.hi GROUP BY b.month
), m_keys AS (
  SELECT b.month, k.code, k.name, k.sector, product(k.n) AS p FROM bounds b
  JOIN key_days k ON k.target_date BETWEEN b.lo AND b.hi GROUP BY ALL
)
SELECT d.month, d.n_dates, TRY_CAST(sum(k.p) AS BIGINT) AS n_rows, CAST(7 + 20 * d.n_dates AS BIGINT) AS n_columns
FROM m_dates d JOIN m_keys k ON k.month = d.month
GROUP BY d.month, d.n_dates
