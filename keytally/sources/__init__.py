"""Readers and writers for page directories, Parquet tables, text exports and versioned tables."""
