"""Top-N and ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, rank, row_number, struct

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, order: Order, k: int, position_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(position_col, row_number().over(Window.orderBy(*order)))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1.

    Spark also applies the limit before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(position_col, position).filter(col(position_col) <= n)


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    rank_col: str = "rank",
    dense_rank_col: str = "tier",
) -> DataFrame:
    """Add rank (with gaps after ties) and dense rank (without gaps) columns within each key.

    One task processes all rows of a key, so use this on aggregates; see ``operators.sequences``.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {rank_col: rank().over(window), dense_rank_col: dense_rank().over(window)}
    )


def first_and_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str = "n_rows"
) -> DataFrame:
    """Return each key's row count and its first and last rows as ``first_*``/``last_*`` columns."""
    value_cols = [name for name in df.columns if name not in keys]
    row = struct(*dict.fromkeys([*order, *value_cols]))
    aggregated = df.groupBy(*keys).agg(
        count("*").alias(count_as), F.min(row).alias("first"), F.max(row).alias("last")
    )
    fields = [
        col(prefix)[c].alias(f"{prefix}_{c}")
        for prefix in ("first", "last")
        for c in value_cols
    ]
    return aggregated.select(*keys, count_as, *fields)
