"""Incremental ingest of daily files with Structured Streaming."""
