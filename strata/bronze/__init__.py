"""Bronze layer: all raw source data, unmodified and append-only, with lineage metadata."""
