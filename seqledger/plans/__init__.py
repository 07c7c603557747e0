"""Load settings, model definitions and warehouse orchestration."""
