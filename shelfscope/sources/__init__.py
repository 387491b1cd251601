"""Parquet and CSV readers, and storage for job output."""
