"""Readers for the Parquet and CSV exports, and storage for job outputs."""
