"""Incremental runs over arriving files with Structured Streaming."""
