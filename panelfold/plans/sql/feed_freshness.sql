-- Per feed and snapshot day as stored: when its last row arrived.
SELECT feed, target_date, max(arrived_at) AS last_arrived_at FROM feed_arrivals GROUP BY feed, target_date
