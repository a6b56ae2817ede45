WITH frame AS (
    SELECT CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date
    FROM stock_panel
    WHERE length(CAST(date AS VARCHAR)) = 8 AND stock_exret IS NOT NULL AND NOT isnan(stock_exret)
),
dated AS (SELECT * FROM frame WHERE date BETWEEN DATE '2000-01-01' AND DATE '2023-12-31'),
per_date AS (SELECT date, count(*) AS n_rows FROM dated GROUP BY date),
ranked AS (
    SELECT date, n_rows, row_number() OVER (ORDER BY date) - 1 AS r, count(*) OVER () AS n FROM per_date
),
seg AS (
    SELECT *, n // 6 AS t,
           CASE WHEN r < n - 5 * (n // 6) THEN 0 ELSE (r - (n - 5 * (n // 6))) // (n // 6) + 1 END AS segment
    FROM ranked
),
folds AS (SELECT * FROM seg CROSS JOIN range(0, 5) f(fold))
SELECT CAST(fold AS INTEGER) AS fold, date,
       CASE WHEN segment <= fold THEN 'train' ELSE 'test' END AS role, n_rows
FROM folds WHERE segment <= fold + 1
