"""Parquet table layouts and idempotent writes."""
