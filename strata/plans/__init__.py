"""Execution planning utilities: broadcast sizing, lineage truncation and concurrency."""
