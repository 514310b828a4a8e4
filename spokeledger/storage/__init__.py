"""Storage for job outputs and intermediate data."""
