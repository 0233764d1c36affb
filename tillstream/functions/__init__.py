"""Column expressions for UTC date arithmetic, monetary amounts, and strict JSON and CSV parsing."""
