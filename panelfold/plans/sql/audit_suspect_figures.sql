-- Figures more than twice or less than half the median of the five days with values on either side.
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
), cells AS (
  SELECT DISTINCT code, day AS target_date, metric, value FROM (
    SELECT code, target_date AS stored, unnest(['price', 'per', 'pbr']) AS metric, unnest([price, per, pbr]) AS value FROM valuation_daily
    UNION ALL SELECT code, target_date, 'sales', CAST(sales AS DOUBLE) FROM rating_daily
  ) JOIN days USING (stored) WHERE code IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY code, metric ORDER BY target_date) AS nth FROM cells
), judged AS (
  SELECT a.code, a.target_date, a.metric, a.value, median(b.value) AS usual
  FROM ranked a JOIN ranked b ON a.code = b.code AND a.metric = b.metric AND a.nth <> b.nth AND abs(a.nth - b.nth) <= 5
  GROUP BY ALL
)
SELECT * FROM judged WHERE usual > 0 AND (value > 2 * usual OR value < usual / 2)
