"""Reading sources, staging intermediate data and publishing tables."""
