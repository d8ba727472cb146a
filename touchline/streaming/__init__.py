"""Structured Streaming jobs over the landed tables."""
