"""Column expressions and small NumPy helpers: parsing, interpolation and bond arithmetic."""
