rows AS (SELECT * FROM clean WHERE ret_12_1 IS NOT NULL),
sized AS (SELECT *, least(50, count(*) OVER (PARTITION BY date) // 2) AS k FROM rows),
ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY date ORDER BY ret_12_1 DESC, stock_ticker ASC, date ASC, permno ASC,
                           stock_exret ASC NULLS FIRST) AS rn_top,
        row_number() OVER (PARTITION BY date ORDER BY ret_12_1 ASC, stock_ticker DESC, date DESC, permno DESC,
                           stock_exret DESC NULLS LAST) AS rn_bottom
    FROM sized
),
holdings AS (
    SELECT stock_ticker, date, permno, stock_exret, ret_12_1 AS predicted_return, 'long' AS leg, 1.0 / k AS weight
    FROM ordered WHERE k > 0 AND rn_top <= k
    UNION ALL
    SELECT stock_ticker, date, permno, stock_exret, ret_12_1, 'short', -1.0 / k
    FROM ordered WHERE k > 0 AND rn_bottom <= k
)
