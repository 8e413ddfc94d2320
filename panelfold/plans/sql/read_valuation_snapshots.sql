-- Every stored valuation row, unchanged.
SELECT target_date, code, sector, price, per, yield_rate, pbr, roe, earning_yield FROM valuation_daily
