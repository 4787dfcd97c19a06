"""Structured Streaming versions of the click-through jobs."""
