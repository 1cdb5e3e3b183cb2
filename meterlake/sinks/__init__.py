"""Idempotent writers for partitioned Parquet tables."""
