"""Structured Streaming jobs over the capture and the typed posts."""
