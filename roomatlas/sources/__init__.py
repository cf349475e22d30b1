"""Readers and writers: Parquet snapshots, saved JSON responses and CSV interchange files."""
