"""Structured Streaming jobs over registry records as they arrive."""
