WITH {clean_panel}, {monthly_holdings}
SELECT * FROM holdings
