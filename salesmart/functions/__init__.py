"""Column expressions of the sales fact and the reports."""
