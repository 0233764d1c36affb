"""Sinks: Parquet tables with atomic writes, and relational databases."""
