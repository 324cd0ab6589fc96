"""Column expressions: cleaning, rounding, labels and keys. All run inside Spark's codegen."""
