"""Readers and writers: raw Parquet inputs, CSV and JSON files, catalog tables."""
