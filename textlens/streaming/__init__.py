"""Structured Streaming services that incrementally update stored results."""
