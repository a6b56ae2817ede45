WITH {clean_panel}, {monthly_holdings}, {aligned}
SELECT date, portfolio_return, n_holdings, n_missing FROM returns
