"""Parquet tables, write strategies and the shared scratch folder."""
