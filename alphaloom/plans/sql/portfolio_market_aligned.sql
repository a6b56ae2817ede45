WITH {clean_panel}, {monthly_holdings}, {aligned}
SELECT * FROM aligned
