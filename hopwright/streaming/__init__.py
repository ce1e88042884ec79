"""Structured Streaming jobs that update stored graph tables with exactly-once semantics."""
