"""Column expressions and supporting vectorized Avro helpers."""
