"""Column expressions shared by the jobs. All are native Spark SQL expressions (no Python UDFs)."""
