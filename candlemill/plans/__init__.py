"""Batch jobs that load, refresh, repair and audit the bar tables."""
