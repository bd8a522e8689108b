"""Cross-domain audits of the raw source tables."""
