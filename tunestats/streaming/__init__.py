"""Structured Streaming jobs over the arriving log and landing files."""
