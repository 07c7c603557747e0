"""Business vault: rebuildable tables derived from the raw vault by applying business rules."""
