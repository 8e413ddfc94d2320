"""Column expressions for days, periods and cell text."""
