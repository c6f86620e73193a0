"""Gold layer: small data marts built from valid Silver sales, one per business question."""
