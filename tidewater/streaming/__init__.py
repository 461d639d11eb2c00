"""Structured Streaming jobs: the feed load, hourly sales totals and snapshot upserts."""
