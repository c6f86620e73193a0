"""Continuous ingestion into the data layers with Structured Streaming."""
