"""Structured Streaming jobs over the encounter change feed."""
