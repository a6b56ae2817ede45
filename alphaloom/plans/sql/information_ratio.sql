WITH {clean_panel}, {monthly_holdings}, {aligned},
te AS (
    SELECT CASE WHEN count(*) >= 2 THEN sqrt(12) * stddev_samp(excess - market_excess) END AS tracking_error,
           avg(excess - market_excess) AS active
    FROM aligned
)
SELECT tracking_error,
       CASE WHEN tracking_error > 0 THEN 12 * active / tracking_error END AS information_ratio
FROM te
