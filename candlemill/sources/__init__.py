"""Readers for landed tables, CSV downloads and JSON records."""
