"""Readers for landed CSV and JSON, relational databases and Parquet, and a data generator."""
