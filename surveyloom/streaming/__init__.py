"""Continuous ingest of upload files with Structured Streaming."""
