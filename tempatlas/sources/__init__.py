"""Readers for the raw-line inputs: Parquet line tables and the original CSV folder layout."""
