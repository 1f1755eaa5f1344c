"""Column expressions for money, time, JSON, text and distance."""
