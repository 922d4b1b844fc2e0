"""Column expressions built from native Spark functions, usable in batch and streaming queries."""
