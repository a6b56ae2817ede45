WITH {clean_panel}, {monthly_holdings}, {aligned}
SELECT CASE WHEN count(*) >= 2 AND var_pop(market_excess) > 0
            THEN 12 * (avg(excess) - regr_slope(excess, market_excess) * avg(market_excess)) END AS alpha,
       CASE WHEN count(*) >= 2 AND var_pop(market_excess) > 0
            THEN regr_slope(excess, market_excess) END AS beta
FROM aligned
