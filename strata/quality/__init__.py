"""Data quality: rules, quality gates, quarantine, schema checks, profiling and integrity audits."""
