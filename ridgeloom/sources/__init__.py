"""Readers and writers for Parquet tables, delimited text files and versioned folders."""
