"""Data sources: landed files, a message broker, databases and Parquet datasets."""
