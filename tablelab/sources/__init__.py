"""Readers and writers: declared-schema tables, CSV and Parquet files, reports."""
