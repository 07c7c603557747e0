"""Full-text search over object paths."""
