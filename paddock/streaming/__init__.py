"""Structured Streaming jobs over raw drops."""
