"""Declared schemas and readers for raw racing drops."""
