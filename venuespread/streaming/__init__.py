"""Structured Streaming jobs: detection, best venues, quote ingest and snapshot building."""
