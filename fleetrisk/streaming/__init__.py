"""Structured Streaming jobs: ingest, running counts, hourly windows, incremental upserts."""
