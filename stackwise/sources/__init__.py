"""Readers and writers: Parquet tables, CSV frames, JSON reports, models and messages."""
