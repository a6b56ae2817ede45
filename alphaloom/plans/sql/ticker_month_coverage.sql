WITH {clean_panel},
tickers AS (SELECT DISTINCT stock_ticker FROM in_range),
months AS (
    SELECT CAST(m AS DATE) AS year_month
    FROM range(DATE '2000-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)
),
counts AS (
    SELECT stock_ticker, date_trunc('month', date) AS year_month, count(*) AS n
    FROM in_range GROUP BY 1, 2
)
SELECT t.stock_ticker, m.year_month, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM tickers t CROSS JOIN months m
LEFT JOIN counts c ON c.stock_ticker = t.stock_ticker AND c.year_month = m.year_month
