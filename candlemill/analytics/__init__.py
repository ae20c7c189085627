"""Reports computed from the bar history."""
