"""Readers and writers for CSV extracts, Parquet tables and the stored summary."""
