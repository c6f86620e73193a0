"""Domain-agnostic DataFrame transformations that preserve parallelism under data skew."""
