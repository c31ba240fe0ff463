"""Structured Streaming jobs over arriving reviews and pair lines."""
