"""Skew-tolerant DataFrame operators that never need all rows for a key to fit in one task."""
