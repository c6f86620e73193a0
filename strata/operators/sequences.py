"""Row numbering and window functions that avoid sending a whole table or key to one task."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from strata.functions.columns import all_of
from strata.operators.ranking import Order
from strata.session import create_local_dataframe, get_shuffle_partitions
from strata.storage.scratch import freeze, materialize

_BLOCKS_PER_TASK = 8


def with_global_row_number(
    df: DataFrame, order: Order, output_column: str = "position"
) -> DataFrame:
    """Add a 1-based global row number. ``order`` must define a total ordering.

    The result is range-partitioned and sorted, so writing it without repartitioning produces
    sorted files with non-overlapping ranges.
    """
    return _assign_row_numbers(df, order, output_column, freeze)[0]


def _assign_row_numbers(
    df: DataFrame,
    order: Order,
    output_column: str,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return the numbered DataFrame and its total row count.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Range boundaries are sampled and vary between executions,
    so the partitions are materialized. Only one row per partition is collected and broadcast.
    """
    partitioned_df = materialize_fn(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )
    offsets, total_rows = [], 0
    for partition_id, first_id, row_count in sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_column), count("*")).collect()
    ):
        offsets.append((partition_id, total_rows + 1 - first_id))
        total_rows += row_count
    offsets_df = broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    numbered_df = partitioned_df.join(offsets_df, "_range").withColumn(
        output_column, col(output_column) + col("_shift")
    )
    return numbered_df.drop("_range", "_shift"), total_rows


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    running: Mapping[str, Column] | None = None,
    nearby: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns per key, tolerating skewed keys. ``order`` must define a total ordering.

    ``running`` maps output column names to values to sum cumulatively within each key.
    ``nearby`` takes the window spec and returns columns, such as ``lag`` or a moving average, that
    read at most ``before`` preceding rows and ``after`` following rows.

    Rows are sorted by key and order and split into equal-sized blocks, and windows are evaluated
    per block. Blocks overlap by the rows that ``nearby`` needs. When a key spans multiple blocks,
    its running totals are carried over from the earlier ones.
    """
    running = running or {}
    numbered_df, total_rows = _assign_row_numbers(
        df, [*keys, *order], "_position", materialize
    )
    num_blocks = get_shuffle_partitions(df.sparkSession) * _BLOCKS_PER_TASK
    block_size = max(ceil(total_rows / num_blocks), before + after, 1)

    def get_block_id(offset: int) -> Column:
        return call_function("div", col("_position") + (offset - 1), lit(block_size))

    result_df = numbered_df.withColumn(
        "_block", explode(sequence(get_block_id(-after), get_block_id(before)))
    )
    is_primary_block = col("_block") == get_block_id(0)
    window = Window.partitionBy("_block", *keys).orderBy("_position")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        name: F.sum(when(is_primary_block, value)).over(cumulative_window)
        for name, value in running.items()
    }
    result_df = result_df.withColumns(
        {**running_totals, **(nearby(window) if nearby else {})}
    ).filter(is_primary_block)
    if running:
        blocks_df = numbered_df.withColumn("_block", get_block_id(0))
        result_df = _add_block_carry(
            result_df,
            _compute_block_carry(blocks_df, keys, running, block_size),
            keys,
            list(running),
        )
    return result_df.drop("_block", "_position")


def _compute_block_carry(
    blocks_df: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, Column],
    block_size: int,
) -> DataFrame:
    """Compute the carry-over totals for each block's last key, with at most one row per block."""
    sums = [F.sum(value).alias(name) for name, value in running.items()]
    boundary_totals_df = (
        blocks_df.groupBy("_block", *keys)
        .agg(F.max("_position").alias("_end"), *sums)
        .filter(col("_end") == (col("_block") + 1) * block_size)
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_block")
    carry_columns = [
        F.sum(name).over(cumulative_window).alias(name) for name in running
    ]
    return boundary_totals_df.select(
        (col("_block") + 1).alias("_block"), *keys, *carry_columns
    )


def _add_block_carry(
    df: DataFrame, carry_df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    carry_df = carry_df.toDF(*[f"_carry_{name}" for name in carry_df.columns])
    join_condition = all_of(
        col(c).eqNullSafe(col(f"_carry_{c}")) for c in ["_block", *keys]
    )
    sums = {
        n: coalesce(col(n) + col(f"_carry_{n}"), n, f"_carry_{n}") for n in sum_columns
    }
    return (
        df.join(broadcast(carry_df), join_condition, "left")
        .withColumns(sums)
        .drop(*carry_df.columns)
    )
