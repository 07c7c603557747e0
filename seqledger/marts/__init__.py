"""Data marts: denormalized tables for the centre's staff, fully refreshed on every load."""
