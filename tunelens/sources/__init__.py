"""Readers and writers: Parquet tables, CSV feed lines and CSV files."""
