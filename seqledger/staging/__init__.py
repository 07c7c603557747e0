"""Persistent staging: the cleaned, typed, append-only history of manually maintained sources."""
