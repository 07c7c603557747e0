"""The raw vault: hubs of business keys, links between them, and satellites with their history."""
