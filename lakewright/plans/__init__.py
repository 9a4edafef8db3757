"""End-to-end jobs: the daily batch, streaming ingest, validation and rule suggestion."""
