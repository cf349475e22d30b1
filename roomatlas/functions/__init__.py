"""Column expressions built from Spark's native functions, so they stay inside generated code."""
