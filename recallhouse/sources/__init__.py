"""Readers for learner source data: exported Parquet tables and complete database files."""
