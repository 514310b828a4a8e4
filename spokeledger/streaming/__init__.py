"""Structured Streaming jobs that incrementally update the report's facts.

Financial totals must be complete and rows arrive weeks late, so no stream uses a watermark or drops
late data.
"""
