"""Column expressions: cleaning rules, CSV fields, strict numbers, rounding."""
