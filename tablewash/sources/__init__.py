"""Readers for Parquet tables and batches of raw JSON and CSV files."""
