"""Structured Streaming into warehouse tables, with exactly-once writes across restarts."""
