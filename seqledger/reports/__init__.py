"""Reports on the feeds, vault and marts. Each takes DataFrames and returns a DataFrame."""
