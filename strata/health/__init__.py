"""Health claims: utilization, cost, chronic conditions and provider fraud risk."""
