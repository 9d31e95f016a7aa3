"""Column expressions based on Spark built-in functions, and executor-side Arrow helpers."""
