"""Models fitted to the bar history."""
