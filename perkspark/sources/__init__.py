"""Readers and writers: raw Parquet tables, workbooks, layer snapshots, CSV, JDBC."""
