returns AS (
    SELECT date, coalesce(sum(weight * stock_exret), 0.0) AS portfolio_return,
           count(*) AS n_holdings, count(*) - count(stock_exret) AS n_missing
    FROM holdings GROUP BY date
),
aligned AS (
    SELECT r.date, r.portfolio_return, m.rf, m.sp_ret,
           r.portfolio_return - m.rf AS excess, m.sp_ret - m.rf AS market_excess
    FROM returns r JOIN market_monthly m ON m.date = r.date
    WHERE m.date BETWEEN DATE '2000-01-01' AND DATE '2023-12-31'
)
