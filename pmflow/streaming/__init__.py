"""Structured Streaming jobs: bronze ingest and incremental silver and gold upkeep."""
