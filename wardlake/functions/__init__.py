"""Column expression helpers. Each takes columns and returns a column without triggering a shuffle."""
