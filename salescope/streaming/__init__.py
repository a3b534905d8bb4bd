"""Structured Streaming jobs over sales message topics."""
