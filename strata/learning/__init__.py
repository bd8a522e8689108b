"""Model training and evaluation on Spark."""
