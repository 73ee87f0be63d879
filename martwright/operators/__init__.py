"""DataFrame operators shared by the reports. None sends an entire table, or all rows for a key, to a single task."""
