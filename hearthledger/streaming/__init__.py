"""Structured Streaming forms of the incremental landing and current-state jobs."""
