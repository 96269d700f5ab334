"""Structured Streaming jobs over the ping table and the API request log."""
