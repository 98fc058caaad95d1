"""Readers and writers for Parquet tables, landing folders, JSON documents and databases."""
