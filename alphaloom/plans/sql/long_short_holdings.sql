WITH {clean_panel},
rows AS (SELECT * FROM clean WHERE ret_12_1 IS NOT NULL),
m AS (SELECT least(50, count(*) // 2) AS k FROM rows),
ordered AS (
    SELECT *,
        row_number() OVER (ORDER BY ret_12_1 DESC, stock_ticker ASC, date ASC, permno ASC,
                           stock_exret ASC NULLS FIRST) AS rn_top,
        row_number() OVER (ORDER BY ret_12_1 ASC, stock_ticker DESC, date DESC, permno DESC,
                           stock_exret DESC NULLS LAST) AS rn_bottom
    FROM rows
)
SELECT stock_ticker, date, permno, stock_exret, ret_12_1 AS predicted_return, 'long' AS leg, 1.0 / m.k AS weight
FROM ordered, m WHERE rn_top <= m.k
UNION ALL
SELECT stock_ticker, date, permno, stock_exret, ret_12_1, 'short', -1.0 / m.k
FROM ordered, m WHERE rn_bottom <= m.k
