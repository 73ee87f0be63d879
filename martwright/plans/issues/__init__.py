"""Data quality issue logging, reports and alerts."""
