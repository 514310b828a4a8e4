"""Source table schemas and data sources."""
