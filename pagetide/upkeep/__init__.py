"""Maintenance jobs that keep a Parquet store consistent, compact and compliant."""
