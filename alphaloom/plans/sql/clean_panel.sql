typed AS (
    SELECT
        CASE WHEN length(CAST(date AS VARCHAR)) = 8
             THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
        regexp_replace(stock_ticker, '^\s+|\s+$', '', 'g') AS stock_ticker,
        permno,
        CASE WHEN isnan(stock_exret) THEN NULL ELSE stock_exret END AS stock_exret,
        CASE WHEN isnan(ret_12_1) THEN NULL ELSE ret_12_1 END AS ret_12_1,
        CASE WHEN isnan(prc) THEN NULL ELSE prc END AS prc
    FROM stock_panel
),
in_range AS (
    SELECT * FROM typed
    WHERE stock_ticker IS NOT NULL AND length(stock_ticker) > 0
      AND date BETWEEN DATE '2000-01-01' AND DATE '2023-12-31'
),
clean AS (
    SELECT *, date_trunc('month', date) AS year_month FROM in_range WHERE date = last_day(date)
)
