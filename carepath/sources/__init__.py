"""Readers and writers: raw Parquet tables, the catalog, CSV/JSON files and JDBC."""
