"""Structured Streaming jobs over the case feed."""
