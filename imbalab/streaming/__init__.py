"""Structured Streaming jobs over arriving transaction and feed files."""
