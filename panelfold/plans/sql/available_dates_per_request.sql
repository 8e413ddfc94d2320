-- Per request: spine days its period selects, with the first and last.
WITH stripped AS (
  SELECT request_id, period, requested_at, sheet,
         string_split(regexp_replace(period, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '-') AS parts
  FROM report_requests
), sides AS (
  SELECT request_id, period, requested_at, sheet, len(parts) AS n,
         regexp_replace(parts[1], '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS s,
         regexp_replace(parts[2], '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS e0
  FROM stripped
), ends AS (
  SELECT *, CASE WHEN length(e0) = 4 THEN substr(s, 1, 4) || e0 ELSE e0 END AS e FROM sides
), resolved AS (
  SELECT request_id, period, requested_at, sheet,
    CASE WHEN (n = 1 AND coalesce(regexp_full_match(s, '[0-9]{8}') AND substr(s, 1, 4) <> '0000' AND try_strptime(s, '%Y%m%d') IS NOT NULL, false)) OR (n = 2 AND coalesce(regexp_full_match(s, '[0-9]{8}') AND substr(s, 1, 4) <> '0000' AND try_strptime(s, '%Y%m%d') IS NOT NULL, false) AND coalesce(regexp_full_match(e, '[0-9]{8}') AND substr(e, 1, 4) <> '0000' AND try_strptime(e, '%Y%m%d') IS NOT NULL, false))
         THEN CAST(strptime(s, '%Y%m%d') AS DATE) END AS start_date,
    CASE WHEN n = 1 AND coalesce(regexp_full_match(s, '[0-9]{8}') AND substr(s, 1, 4) <> '0000' AND try_strptime(s, '%Y%m%d') IS NOT NULL, false) THEN CAST(strptime(s, '%Y%m%d') AS DATE)
         WHEN n = 2 AND coalesce(regexp_full_match(s, '[0-9]{8}') AND substr(s, 1, 4) <> '0000' AND try_strptime(s, '%Y%m%d') IS NOT NULL, false) AND coalesce(regexp_full_match(e, '[0-9]{8}') AND substr(e, 1, 4) <> '0000' AND try_strptime(e, '%Y%m%d') IS NOT NULL, false) THEN CAST(strptime(e, '%Y%m%d') AS DATE) END AS end_date
  FROM ends
), spine_dates AS (SELECT DISTINCT target_date FROM coverage_daily)
SELECT r.request_id, r.start_date, r.end_date, CAST(count(d.target_date) AS BIGINT) AS n_dates,
       min(d.target_date) AS first_date, max(d.target_date) AS last_date
FROM resolved r
LEFT JOIN spine_dates d
  ON d.target_date BETWEEN strftime(r.start_date, '%Y%m%d') AND strftime(r.end_date, '%Y%m%d')
GROUP BY r.request_id, r.start_date, r.end_date
