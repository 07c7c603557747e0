"""Declarative data quality checks for warehouse tables and raw sources."""
