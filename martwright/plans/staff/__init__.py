"""Employee and department reports and table updates."""
