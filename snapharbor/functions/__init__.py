"""Column expressions. All of them are native Spark and independent of the session time zone."""
