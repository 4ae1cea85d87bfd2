"""Scans and sinks: raw tables, CSV exports, year-partitioned Parquet tables."""
