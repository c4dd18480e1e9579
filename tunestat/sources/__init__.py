"""Readers and writers: Parquet tables, the raw and processed CSV zones, JDBC."""
