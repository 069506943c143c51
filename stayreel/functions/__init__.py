"""Column expressions built from native Spark functions. All return null for invalid input."""
