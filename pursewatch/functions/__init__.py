"""Column expressions for text, money and dates."""
