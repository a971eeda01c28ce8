"""Structured Streaming jobs: enrichment upsert, landing, de-duplication, windows and sessions."""
