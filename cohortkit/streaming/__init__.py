"""Structured Streaming versions of the ingest and participation jobs."""
