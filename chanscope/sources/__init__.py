"""Readers and writers: Parquet tables, partitioned CSV, the catalog, landed JSON."""
