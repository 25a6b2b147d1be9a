"""Column expressions for quoting, parsing, arithmetic and per-row payment features."""
