-- Every stored rating row, unchanged.
SELECT target_date, code, rating, sales, profit, scale, cheap, growth, profitab, safety, risk,
       return_rate, liquidity, trend, forex, technical
FROM rating_daily
