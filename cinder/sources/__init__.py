"""Readers for the job inputs: Parquet tables, price CSV files and PNG file records."""
