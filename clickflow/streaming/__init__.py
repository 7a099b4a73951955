"""Structured Streaming jobs over the log topic and tracker requests."""
