"""Structured Streaming jobs: the daily metrics stream, the clean-trips
table stream and the CSV ingest stream."""
