"""Structured Streaming jobs that keep materialized views up to date."""
