"""Structured Streaming jobs: feed ingestion and the incrementally kept catalog."""
