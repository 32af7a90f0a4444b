"""Structured Streaming landing and loads."""
