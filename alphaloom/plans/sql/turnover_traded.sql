WITH {clean_panel}, {monthly_holdings},
w AS (SELECT date, stock_ticker, sum(weight) AS w FROM holdings GROUP BY 1, 2),
dates AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM holdings)),
pairs AS (
    SELECT d.date, coalesce(a.stock_ticker, b.stock_ticker) AS stock_ticker,
           coalesce(a.w, 0) AS cur, coalesce(b.w, 0) AS prev_w
    FROM dates d
    JOIN (SELECT DISTINCT stock_ticker FROM w) t ON TRUE
    LEFT JOIN w a ON a.date = d.date AND a.stock_ticker = t.stock_ticker
    LEFT JOIN w b ON b.date = d.prev AND b.stock_ticker = t.stock_ticker
    WHERE d.prev IS NOT NULL AND (a.w IS NOT NULL OR b.w IS NOT NULL)
),
c AS (SELECT date, sum(abs(cur - prev_w)) / 2 AS c FROM pairs GROUP BY date),
all_dates AS (
    SELECT d.date, coalesce(c.c, 0) AS c FROM dates d LEFT JOIN c ON c.date = d.date WHERE d.prev IS NOT NULL
)
SELECT 12 * avg(c) AS turnover FROM all_dates
