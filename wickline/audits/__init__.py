"""Data quality checks for incoming and stored data."""
