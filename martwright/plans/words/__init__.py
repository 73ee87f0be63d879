"""Word frequencies in text."""
