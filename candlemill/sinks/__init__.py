"""Output sinks for Parquet tables and relational databases."""
