"""Structured Streaming ingest and aggregates, plus batch-at-a-time incremental merges."""
