"""Readers and writers for text dumps, Parquet tables and versioned tables."""
