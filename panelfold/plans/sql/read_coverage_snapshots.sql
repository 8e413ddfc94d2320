-- Every stored coverage row, unchanged.
SELECT target_date, code, name, url_a, url_b, url_c FROM coverage_daily
