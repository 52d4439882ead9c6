"""Column-to-column helpers built only from Spark's built-in functions."""
