WITH {clean_panel}, {monthly_holdings}, {aligned}
SELECT portfolio_return AS max_monthly_loss, date
FROM aligned ORDER BY portfolio_return ASC, date ASC LIMIT 1
