-- Days with rows stored since the panel's last build, and their panel rows now.
WITH late AS (
  SELECT target_date, count(*) AS n_arrived FROM feed_arrivals
  WHERE arrived_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY target_date
), long AS (
  SELECT c.target_date, count(*) AS n_rows
  FROM coverage_daily c
  LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  LEFT JOIN rating_daily m ON m.target_date = c.target_date AND m.code = c.code
  GROUP BY c.target_date
)
SELECT target_date, n_arrived, coalesce(n_rows, 0) AS n_rows FROM late LEFT JOIN long USING (target_date)
