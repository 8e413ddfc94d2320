-- Each code's links from its newest day in April 2025.
SELECT code, url_a AS ref_url_1, url_b AS ref_url_2, url_c AS ref_url_3
FROM coverage_daily
WHERE target_date BETWEEN '20250401' AND '20250430'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY target_date DESC,
  url_a DESC NULLS LAST, url_b DESC NULLS LAST, url_c DESC NULLS LAST) = 1
