"""Retail pipeline: SCD Type 2 product history and point-in-time pricing of sales."""
