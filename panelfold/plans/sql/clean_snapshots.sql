-- Per table and repaired day: stored rows, rows whose date was repaired, and distinct rows left.
WITH texts AS (
  SELECT target_date AS stored FROM coverage_daily
  UNION SELECT target_date FROM valuation_daily
  UNION SELECT target_date FROM rating_daily
), bare AS (
  SELECT stored, regexp_replace(stored, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS b FROM texts
), digits AS (
  SELECT stored, CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN replace(b, '-', '') ELSE b END AS day FROM bare
), days AS (
  SELECT stored, day FROM digits
  WHERE regexp_full_match(day, '[0-9]{8}') AND day NOT LIKE '0000%' AND try_strptime(day, '%Y%m%d') IS NOT NULL
)
SELECT 'coverage_daily' AS source, s.target_date, n_stored, n_repaired, n_clean
FROM (SELECT day AS target_date, count(*) AS n_stored, count(*) FILTER (stored <> day) AS n_repaired
      FROM (SELECT t.target_date AS stored, d.day FROM coverage_daily t JOIN days d ON d.stored = t.target_date) GROUP BY day) s
JOIN (SELECT target_date, count(*) AS n_clean
      FROM (SELECT DISTINCT d.day AS target_date, t.* EXCLUDE (target_date) FROM coverage_daily t JOIN days d ON d.stored = t.target_date)
      GROUP BY target_date) c ON c.target_date = s.target_date
UNION ALL
SELECT 'valuation_daily' AS source, s.target_date, n_stored, n_repaired, n_clean
FROM (SELECT day AS target_date, count(*) AS n_stored, count(*) FILTER (stored <> day) AS n_repaired
      FROM (SELECT t.target_date AS stored, d.day FROM valuation_daily t JOIN days d ON d.stored = t.target_date) GROUP BY day) s
JOIN (SELECT target_date, count(*) AS n_clean
      FROM (SELECT DISTINCT d.day AS target_date, t.* EXCLUDE (target_date) FROM valuation_daily t JOIN days d ON d.stored = t.target_date)
      GROUP BY target_date) c ON c.target_date = s.target_date
UNION ALL
SELECT 'rating_daily' AS source, s.target_date, n_stored, n_repaired, n_clean
FROM (SELECT day AS target_date, count(*) AS n_stored, count(*) FILTER (stored <> day) AS n_repaired
      FROM (SELECT t.target_date AS stored, d.day FROM rating_daily t JOIN days d ON d.stored = t.target_date) GROUP BY day) s
JOIN (SELECT target_date, count(*) AS n_clean
      FROM (SELECT DISTINCT d.day AS target_date, t.* EXCLUDE (target_date) FROM rating_daily t JOIN days d ON d.stored = t.target_date)
      GROUP BY target_date) c ON c.target_date = s.target_date
