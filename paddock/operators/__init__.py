"""Reusable DataFrame operators: dedup, key checks, merges, ranking, storage."""
