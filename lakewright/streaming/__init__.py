"""Structured Streaming ingest of change messages into per-table change logs."""
