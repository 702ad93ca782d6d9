"""Column expressions, and the small NumPy helpers that tasks apply to bounded pieces of data."""
