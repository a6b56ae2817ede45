WITH {clean_panel}, {monthly_holdings}, {aligned},
stats AS (
    SELECT count(*) AS n, avg(excess) AS me, stddev_samp(excess) AS sde,
           regr_slope(excess, market_excess) AS beta, avg(market_excess) AS mm, var_pop(market_excess) AS vm,
           stddev_samp(excess - market_excess) AS sda, avg(excess - market_excess) AS ma,
           min(portfolio_return) AS worst
    FROM aligned
),
w AS (
    SELECT date,
           product(1 + excess) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
    FROM aligned
),
p AS (SELECT wealth, max(wealth) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM w),
dd AS (SELECT min((wealth - peak) / peak) AS max_drawdown FROM p),
g AS (SELECT date, sum(abs(weight)) / 2 AS g FROM holdings GROUP BY date),
tc AS (SELECT abs(g - lag(g) OVER (ORDER BY date)) AS chg FROM g),
tv AS (SELECT 12 * avg(chg) AS turnover FROM tc)
SELECT
    CASE WHEN n >= 2 AND sde > 0 THEN sqrt(12) * me / sde END AS sharpe_ratio,
    CASE WHEN n >= 2 AND vm > 0 THEN 12 * (me - beta * mm) END AS alpha,
    CASE WHEN n >= 2 AND vm > 0 THEN beta END AS beta,
    CASE WHEN n >= 2 AND sda > 0 THEN 12 * ma / (sqrt(12) * sda) END AS information_ratio,
    CASE WHEN n >= 2 THEN sqrt(12) * sda END AS tracking_error,
    worst AS max_monthly_loss,
    max_drawdown,
    turnover,
    n AS n_months
FROM stats, dd, tv
