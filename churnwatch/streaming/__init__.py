"""Structured Streaming jobs over the scoring request log."""
