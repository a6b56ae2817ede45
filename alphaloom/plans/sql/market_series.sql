SELECT date, rf, sp_ret FROM market_monthly
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2023-12-31'
