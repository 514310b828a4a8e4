"""Analytics that complement the report: audits, trends, rider and fleet metrics, and sketches."""
