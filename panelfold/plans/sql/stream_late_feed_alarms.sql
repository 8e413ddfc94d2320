-- Covered days and side feeds without a row six hours after the day's first coverage row.
WITH first AS (
  SELECT feed, target_date, min(arrived_at) AS arrived_at FROM feed_arrivals GROUP BY feed, target_date
), due AS (
  SELECT target_date, arrived_at + INTERVAL 6 HOURS AS due_at FROM first WHERE feed = 'coverage_daily'
), sides AS (
  SELECT unnest(['valuation_daily', 'rating_daily']) AS feed
)
SELECT d.target_date, s.feed, d.due_at, f.arrived_at
FROM due d CROSS JOIN sides s LEFT JOIN first f ON f.target_date = d.target_date AND f.feed = s.feed
WHERE (f.arrived_at IS NULL OR f.arrived_at > d.due_at) AND (SELECT max(arrived_at) FROM feed_arrivals) > d.due_at
