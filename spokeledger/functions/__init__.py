"""Column expressions for time and money, using Spark's built-in functions."""
