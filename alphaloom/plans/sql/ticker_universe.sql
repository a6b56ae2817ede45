WITH {clean_panel}
SELECT stock_ticker, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_rows, count(DISTINCT permno) AS n_permnos
FROM clean GROUP BY stock_ticker
