"""Structured Streaming versions of the live football views."""
