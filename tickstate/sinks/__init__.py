"""Sinks: tables, batch-versioned upsert targets, message topics, text reports and CSV."""
