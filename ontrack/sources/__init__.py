"""Readers and writers: Parquet tables, zipped archives, text layouts and
published lookup tables."""
