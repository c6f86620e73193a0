"""Sinks: versioned Parquet tables, catalog registration, file layout and shared scratch space."""
