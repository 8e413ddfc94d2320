"""Structured Streaming jobs over the snapshot feeds."""
