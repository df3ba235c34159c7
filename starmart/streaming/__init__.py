"""Structured Streaming jobs: exactly-once booking ingest and a live daily fact."""
