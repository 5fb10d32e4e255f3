"""Readers and writers for CSV and Parquet files, catalog tables, keyed tables and scratch folders."""
