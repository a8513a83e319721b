"""Column expression helpers that take columns and return a column."""
