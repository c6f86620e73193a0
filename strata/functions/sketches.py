"""Approximate distinct counts with HyperLogLog. Each task shuffles only one sketch per group."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2**14 buckets give a standard error below 1%.
_SKETCH_BITS = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count, independently of row order and partitioning.

    The sketch is unioned with itself because an unmerged sketch's estimate depends on input order.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
