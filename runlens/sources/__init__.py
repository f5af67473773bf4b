"""Readers and writers for folders of run files, Parquet tables, CSV reports and scratch storage."""
