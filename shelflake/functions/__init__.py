"""Column expressions for missing values, strict parsing, exact rounding, CSV fields and distances."""
