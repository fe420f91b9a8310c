"""Column expressions for UTC dates, fixed-point numbers and sparse feature text."""
