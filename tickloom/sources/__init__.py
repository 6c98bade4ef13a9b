"""Readers and writers for landing files, Parquet tables and SQL databases."""
