"""Partitioned Parquet writes and the layouts that control their output files.

A layout is a function that takes a DataFrame and its partition columns and distributes the rows
across write tasks.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, nullif

from strata.operators.joins import lookup_join, row_salt
from strata.plans.scans import scan_size
from strata.session import create_local_dataframe

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]

# A partition is identified by its values as they appear in directory names, with None for null.
Partition = tuple[str | None, ...]

MEBIBYTE = 1024 * 1024

# A few small files per partition are harmless, and can avoid a shuffle or keep a write parallel.
_SMALL_FILES_PER_PARTITION = 8
_SMALL_FILE_BYTES = 8 * MEBIBYTE

# Approximate size of the text input that produces a 128 MB Parquet file.
_TEXT_BYTES_PER_FILE = 512 * MEBIBYTE


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    append: bool = False,
    max_rows_per_file: int | None = None,
    layout: Layout | None = None,
) -> None:
    """Write plain Snappy Parquet that any engine can read. ``path`` must be new unless appending."""
    apply_layout = layout or (
        make_max_rows_layout(max_rows_per_file) if max_rows_per_file else balanced
    )
    writer = apply_layout(df, partition_by).write.partitionBy(*partition_by)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path, "append" if append else "error", compression="snappy")


def build_partition_key(columns: Sequence[str]) -> Column:
    """Build a column that holds each row's partition values as an array of strings."""
    values = [nullif(col(name).cast("string"), lit("")) for name in columns]
    return array(*values).cast("array<string>")


def is_in_partitions(columns: Sequence[str], partitions: Iterable[Partition]) -> Column:
    partition_keys = [
        lit(list(partition)).cast("array<string>") for partition in partitions
    ]
    return build_partition_key(columns).isin(partition_keys)


def count_rows_per_partition(
    df: DataFrame, columns: Sequence[str]
) -> dict[Partition, int]:
    """Return the row count of each non-empty partition."""
    counts = (
        df.groupBy(*columns)
        .count()
        .select(build_partition_key(columns), "count")
        .collect()
    )
    return {tuple(values): row_count for values, row_count in counts if row_count}


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    return set(count_rows_per_partition(df, columns))


def is_fragmented(scan_df: DataFrame, num_partitions: int) -> bool:
    """Return whether a scan of ``num_partitions`` partitions opens too many small files."""
    num_files, size_bytes = scan_size(scan_df)
    return (
        num_files
        > num_partitions * _SMALL_FILES_PER_PARTITION + size_bytes // _SMALL_FILE_BYTES
    )


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file and large ones are split across tasks.

    The split size is controlled by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return df.hint("rebalance", *partition_by)


def make_sorted_layout(*columns: str, spread: Layout = balanced) -> Layout:
    """Return a layout that applies ``spread`` and sorts each file, so range scans skip most pages."""

    def apply_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return spread(df, partition_by).sortWithinPartitions(*partition_by, *columns)

    return apply_layout


def as_given(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Preserve the DataFrame's existing partitioning and row order."""
    return df


def coalesce_by_input_size(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Coalesce scan tasks without a shuffle, for text files that all load into one partition."""
    size_bytes = scan_size(df).bytes
    min_tasks = min(size_bytes // MEBIBYTE, _SMALL_FILES_PER_PARTITION)
    return df.coalesce(max(size_bytes // _TEXT_BYTES_PER_FILE, min_tasks, 1))


def fixed_files(file_counts: Mapping[Partition, int]) -> Layout:
    """Return a layout with a fixed task and file count per partition. Unlisted ones get one file."""

    def apply_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        task_ranges, num_tasks = [], 0
        for partition, num_files in file_counts.items():
            task_ranges.append((list(partition), num_tasks, num_files))
            num_tasks += num_files
        ranges_df = create_local_dataframe(
            df.sparkSession, task_ranges, "_part array<string>, _first int, _files int"
        )
        assigned_df = lookup_join(
            df.withColumn("_part", build_partition_key(partition_by)),
            ranges_df,
            "_part",
        )
        task_id = coalesce(col("_first") + row_salt(df, col("_files")), lit(0))
        assigned_df = assigned_df.withColumn("_task", task_id).drop(*ranges_df.columns)
        return assigned_df.repartitionById(max(num_tasks, 1), "_task").drop("_task")

    return apply_layout


def make_max_rows_layout(max_rows: int) -> Layout:
    """Return a layout with the fewest tasks per partition that hold about ``max_rows`` rows each.

    Requires an extra pass over the data to count rows.
    """

    def apply_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        row_counts = count_rows_per_partition(df, partition_by)
        file_counts = {
            partition: ceil(count / max_rows) for partition, count in row_counts.items()
        }
        return fixed_files(file_counts)(df, partition_by)

    return apply_layout
