"""Parquet table storage with atomic commits and catalog registration."""
