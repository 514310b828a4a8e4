"""Domain-agnostic DataFrame operators for any entity or fact table."""
