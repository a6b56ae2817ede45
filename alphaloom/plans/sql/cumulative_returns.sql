WITH {clean_panel}, {monthly_holdings}, {aligned}
SELECT date,
       product(1 + excess) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth,
       product(1 + market_excess) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS market_wealth
FROM aligned
