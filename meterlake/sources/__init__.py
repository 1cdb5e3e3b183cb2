"""Readers for Parquet tables and parsers for raw JSON responses."""
