"""Silver layer: one typed, enriched, validity-flagged row per sale, and the jobs that update it."""
