"""Column-level helpers with fixed missing-value and zero-divisor semantics."""
