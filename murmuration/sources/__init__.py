"""Readers for the raw tables: Parquet tables, line formats, JSON capture and streams."""
