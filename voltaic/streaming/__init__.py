"""Structured Streaming jobs over swap events."""
