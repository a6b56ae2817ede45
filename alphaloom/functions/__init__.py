"""Column-level helpers: dates, missing values and small numeric formulas."""
