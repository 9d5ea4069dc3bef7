"""Column expressions for strict JSON parsing, paths, IDs, encodings and regular expressions."""
