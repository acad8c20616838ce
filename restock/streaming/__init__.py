"""Structured Streaming jobs over the scoring feed."""
