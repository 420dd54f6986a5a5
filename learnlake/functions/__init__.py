"""Column functions: scalar business rules as native Spark expressions (no Python UDFs)."""
