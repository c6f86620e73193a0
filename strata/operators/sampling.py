"""Sampling and previewing DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from strata.functions.draws import uniform


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Return all rows for a random ``fraction`` of the keys.

    Keys are selected by hashing them with the seed, so no shuffle is needed. Unlike with
    ``DataFrame.sample``, the result does not depend on the input's order or partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return df.filter(uniform(seed, *map(col, keys)) < fraction)


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, with the total row count in ``n_rows``."""
    return df.limit(num_rows).withColumn("n_rows", df.agg(count("*")).scalar())
