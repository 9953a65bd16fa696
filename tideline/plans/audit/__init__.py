"""Audit of the raw sources."""
