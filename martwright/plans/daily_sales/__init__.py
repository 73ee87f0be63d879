"""Daily sales file feed: data quality checks, line totals and the low-sales alert."""
