-- Each code's newest day over the whole spine with the links of one row of that day.
SELECT code, target_date, url_a AS ref_url_1, url_b AS ref_url_2, url_c AS ref_url_3
FROM coverage_daily
QUALIFY row_number() OVER (PARTITION BY code ORDER BY target_date DESC,
  url_a DESC NULLS LAST, url_b DESC NULLS LAST, url_c DESC NULLS LAST) = 1
