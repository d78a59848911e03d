"""Continuous ingestion of staged files with Structured Streaming."""
