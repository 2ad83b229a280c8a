"""Readers for topics, Parquet extracts, source databases and file directories."""
