"""Column expressions for text, numbers, dates and conditions, using Spark's built-in functions."""
