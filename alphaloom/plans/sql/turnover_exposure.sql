WITH {clean_panel}, {monthly_holdings},
g AS (SELECT date, sum(abs(weight)) / 2 AS g FROM holdings GROUP BY date),
c AS (SELECT abs(g - lag(g) OVER (ORDER BY date)) AS chg FROM g)
SELECT 12 * avg(chg) AS turnover FROM c
