"""Property underwriting: quality rules, loss experience and claim frequencies per risk segment."""
