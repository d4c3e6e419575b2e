"""Structured Streaming forms of the session, reorder, dedup and ingest jobs."""
