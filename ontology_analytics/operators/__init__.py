"""Reusable DataFrame operators: contracts, expansion, counting, skew, graphs, sketches."""
