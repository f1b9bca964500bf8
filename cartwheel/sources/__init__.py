"""Readers and writers for the shop tables: Parquet folders and CSV exports."""
