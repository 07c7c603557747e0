"""Raw data sources: change feeds, spreadsheet exports, frozen portal tables and the alias list."""
