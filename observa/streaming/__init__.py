"""Structured Streaming jobs over movement lines arriving as files."""
