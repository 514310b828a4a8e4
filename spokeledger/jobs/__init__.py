"""Batch jobs that write reports, source extracts and incrementally updated tables."""
