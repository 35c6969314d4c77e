"""Structured Streaming jobs: readings ingest and a continuously updated shift report."""
