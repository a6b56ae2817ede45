WITH {clean_panel}, {monthly_holdings}, {aligned},
w AS (
    SELECT date,
           product(1 + excess) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
    FROM aligned
),
p AS (SELECT date, wealth, max(wealth) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM w),
d AS (SELECT date, (wealth - peak) / peak AS drawdown FROM p)
SELECT drawdown AS max_drawdown, date AS trough_date FROM d ORDER BY drawdown ASC, date ASC LIMIT 1
