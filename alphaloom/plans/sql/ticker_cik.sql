WITH found AS (
    SELECT upper(regexp_replace(stock_ticker, '^\s+|\s+$', '', 'g')) AS stock_ticker, fetched_at,
           nullif(regexp_extract(html, 'CIK=([0-9]{10})', 1), '') AS cik
    FROM company_pages WHERE status = 200
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY fetched_at DESC, cik ASC) AS rn
    FROM found WHERE cik IS NOT NULL AND length(stock_ticker) > 0
)
SELECT stock_ticker, cik FROM ranked WHERE rn = 1
