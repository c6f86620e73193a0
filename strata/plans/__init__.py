"""Spark query plan inspection: size estimates, file scans and runtime metrics."""
