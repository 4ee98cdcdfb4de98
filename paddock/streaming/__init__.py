"""Structured Streaming jobs that keep current tables and aggregates up to date."""
