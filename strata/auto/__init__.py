"""Auto insurance: claims, reported fraud and vehicle enrichment, in one job with telematics."""
