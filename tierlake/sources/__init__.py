"""Readers and writers: bronze JSON lines, Parquet layers, the catalog, HTTP."""
