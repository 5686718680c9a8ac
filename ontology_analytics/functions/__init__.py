"""Column expressions: labels and identifier formats."""
