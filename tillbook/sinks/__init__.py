"""Sinks for keyed Parquet tables with atomic commits, and for relational databases."""
