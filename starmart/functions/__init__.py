"""Column expressions built entirely on native Spark SQL, with no Python UDFs."""
