"""Schema definitions and Parquet tables that support append, merge and overwrite."""
