"""Readers for raw JSON files and for the parsed Parquet feeds."""
