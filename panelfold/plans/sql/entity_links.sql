-- April 2025's entity keys with their code's latest links.
WITH entities AS (
  SELECT DISTINCT c.code, c.name, v.sector
  FROM coverage_daily c LEFT JOIN valuation_daily v ON v.target_date = c.target_date AND v.code = c.code
  WHERE c.target_date BETWEEN '20250401' AND '20250430'
), links AS (
  SELECT code, url_a AS ref_url_1, url_b AS ref_url_2, url_c AS ref_url_3
  FROM coverage_daily
  WHERE target_date BETWEEN '20250401' AND '20250430'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY target_date DESC,
    url_a DESC NULLS LAST, url_b DESC NULLS LAST, url_c DESC NULLS LAST) = 1
)
SELECT e.code, e.name, e.sector, l.ref_url_1, l.ref_url_2, l.ref_url_3
FROM entities e LEFT JOIN links l ON l.code IS NOT DISTINCT FROM e.code
