"""Structured Streaming jobs: enrichment, ingest, deduplication and windowed trends."""
