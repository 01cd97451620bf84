"""Column expressions for date arithmetic, monetary amounts, and parsing typed values from CSV and JSON."""
