"""Column expressions for UTC calendar arithmetic, strict JSON decoding and value handling."""
