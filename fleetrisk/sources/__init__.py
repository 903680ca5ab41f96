"""Readers and writers: declared schemas, Parquet and CSV tables, workbooks."""
