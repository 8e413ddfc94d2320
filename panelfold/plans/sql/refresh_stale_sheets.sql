-- Per sheet: the written request it holds, and rows that arrived too late for that request's report.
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
), spine_dates AS (SELECT DISTINCT target_date FROM coverage_daily), long_keys AS (
  SELECT c.target_date, c.code, c.name, v.sector
  FROM coverage_daily c
  LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code
), key_days AS (
  SELECT target_date, code, name, sector, count(*) AS n FROM long_keys GROUP BY ALL
),
req_dates AS (
  SELECT r.request_id, CAST(count(d.target_date) AS BIGINT) AS n_dates
  FROM resolved r
  LEFT JOIN spine_dates d
    ON d.target_date BETWEEN strftime(r.start_date, '%Y%m%d') AND strftime(r.end_date, '%Y%m%d')
  GROUP BY r.request_id
), req_keys AS (
  SELECT r.request_id, k.code, k.name, k.sector, product(k.n) AS p
  FROM resolved r
  JOIN key_days k
    ON k.target_date BETWEEN strftime(r.start_date, '%Y%m%d') AND strftime(r.end_date, '%Y%m%d')
  GROUP BY ALL
), req_rows AS (
  SELECT request_id, TRY_CAST(sum(p) AS BIGINT) AS n_rows FROM req_keys GROUP BY request_id
), held AS (
  SELECT r.* FROM resolved r JOIN req_rows w ON w.request_id = r.request_id AND w.n_rows IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.sheet ORDER BY r.requested_at DESC, r.request_id DESC) = 1
), counted AS (
  SELECT a.target_date, a.arrived_at FROM feed_arrivals a
  WHERE a.feed = 'coverage_daily' OR EXISTS (
    SELECT 1 FROM coverage_daily c WHERE c.target_date = a.target_date AND c.code = a.code)
)
SELECT h.sheet, h.request_id, count(a.arrived_at) AS n_late
FROM held h
LEFT JOIN counted a ON a.arrived_at > h.requested_at
  AND a.target_date BETWEEN strftime(h.start_date, '%Y%m%d') AND strftime(h.end_date, '%Y%m%d')
GROUP BY h.sheet, h.request_id
