WITH {clean_panel}, {monthly_holdings}, {aligned}
SELECT CASE WHEN count(*) >= 2 AND stddev_samp(excess) > 0
            THEN sqrt(12) * avg(excess) / stddev_samp(excess) END AS sharpe_ratio,
       count(*) AS n_months
FROM aligned
