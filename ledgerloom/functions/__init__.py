"""Column expressions: each takes columns and returns a column, and never shuffles."""
