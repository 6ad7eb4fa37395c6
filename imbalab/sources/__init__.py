"""Readers and writers: Parquet tables, delimited files, the raw card feed."""
