"""Data quality checks on the raw inputs and the stored tables."""
