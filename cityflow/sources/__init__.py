"""Readers: Parquet tables, delimited and text files, topic records."""
