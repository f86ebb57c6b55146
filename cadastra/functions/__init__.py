"""Column expressions for standardizing registry values."""
