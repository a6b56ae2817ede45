WITH {clean_panel},
pairs AS (
    SELECT 'stock_ticker' AS "column", stock_ticker AS value FROM clean
    UNION ALL
    SELECT 'date', strftime(date, '%Y-%m-%d') FROM clean
),
counts AS (SELECT "column", value, count(*) AS freq FROM pairs GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY freq DESC, value ASC) AS rn FROM counts
)
SELECT "column", CAST(sum(freq) AS BIGINT) AS count, count(*) AS "distinct",
       max(CASE WHEN rn = 1 THEN value END) AS top,
       CAST(max(CASE WHEN rn = 1 THEN freq END) AS BIGINT) AS freq
FROM ranked GROUP BY "column"
