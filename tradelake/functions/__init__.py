"""Column expressions composed entirely of Spark's built-in functions."""
