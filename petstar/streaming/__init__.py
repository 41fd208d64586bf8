"""Structured Streaming jobs over sales files as they land."""
