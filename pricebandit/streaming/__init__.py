"""Structured Streaming jobs over the arriving feedback log."""
