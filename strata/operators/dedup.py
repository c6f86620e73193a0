"""Deduplication operators.

All are implemented as aggregations, so map-side partial aggregation reduces rows before the
shuffle, and even a hot key contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from strata.functions.columns import quoted


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. ``aggregates`` are computed
    over all rows for each key in the same pass.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_row"), *agg_exprs)
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return latest.selectExpr(*columns, *aggregates)


def as_of(
    history: DataFrame, keys: Sequence[str], order: Sequence[str], cutoff: Column
) -> DataFrame:
    """Return the latest row per key as of ``cutoff``; ``order`` must start with the ingestion time.

    ``reloaded_later`` flags keys that also have rows ingested after the cutoff.
    """
    is_known = col(order[0]) <= cutoff
    latest = latest_by_key(
        history.withColumn("_known", is_known),
        keys,
        ["_known", *order],
        reloaded_later=F.max(~is_known),
    )
    return latest.filter("_known").drop("_known")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. The selected row may differ between runs."""
    return df.dropDuplicates(list(keys))


def count_row_occurrences(df: DataFrame, count_as: str = "n_copies") -> DataFrame:
    """Return each distinct row with its occurrence count, treating nulls as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_as))
