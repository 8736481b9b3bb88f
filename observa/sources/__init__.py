"""Readers and writers: Parquet tables, delimited text, snapshots, zip archives, workbooks."""
