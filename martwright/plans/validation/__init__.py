"""Data quality checks for the shop's incoming files."""
