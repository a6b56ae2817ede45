WITH {clean_panel}, {monthly_holdings}, {aligned},
w AS (
    SELECT date,
           product(1 + excess) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
    FROM aligned
),
p AS (SELECT date, wealth, max(wealth) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM w)
SELECT date, wealth, peak, CASE WHEN peak <> 0 THEN (wealth - peak) / peak END AS drawdown FROM p
