-- Keys (target_date, code) stored more than once per table, with row and distinct-row counts.
WITH v AS (SELECT target_date, code, count(*) AS n FROM valuation_daily
      GROUP BY target_date, code, sector, price, per, yield_rate, pbr, roe, earning_yield),
r AS (SELECT target_date, code, count(*) AS n FROM rating_daily
      GROUP BY target_date, code, rating, sales, profit, scale, cheap, growth, profitab, safety, risk,
               return_rate, liquidity, trend, forex, technical),
c_rows AS (SELECT target_date, code, count(*) AS n FROM coverage_daily
           GROUP BY target_date, code, name, url_a, url_b, url_c)
SELECT 'coverage_daily' AS source, target_date, code, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM c_rows GROUP BY target_date, code HAVING sum(n) > 1
UNION ALL
SELECT 'valuation_daily', target_date, code, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT)
FROM v GROUP BY target_date, code HAVING sum(n) > 1
UNION ALL
SELECT 'rating_daily', target_date, code, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT)
FROM r GROUP BY target_date, code HAVING sum(n) > 1
