"""Relational patterns shared by the jobs."""
