"""Structured Streaming jobs over arriving registry rows."""
