"""File health reports, based on row counts and file sizes without reading any data columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strata.storage.layout import MEBIBYTE
from strata.storage.table import Table

HEALTHY_FILE_BYTES = 128 * MEBIBYTE
MIN_PARTITION_BYTES = MEBIBYTE


def aggregate_per_file(
    df: DataFrame, partition_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per scanned file, with ``file_size``, ``file_rows`` and any ``aggregates``."""
    grouped_by_file = df.groupBy(
        *partition_by, "_metadata.file_path", "_metadata.file_size"
    )
    return grouped_by_file.agg(count("*").alias("file_rows"), *aggregates)


def report_file_health(
    spark: SparkSession,
    path: str,
    target_file_bytes: int = HEALTHY_FILE_BYTES,
    min_partition_bytes: int = MIN_PARTITION_BYTES,
) -> DataFrame:
    """Report file, row and byte counts per partition of the Parquet folder at ``path``.

    A partition is ``fragmented`` if it has multiple files averaging under ``target_file_bytes``,
    and ``undersized`` if its total size is below ``min_partition_bytes``.
    """
    table = Table(spark, path)
    df = table.read()
    partition_by = table.partition_by
    n_files = count("*")
    n_bytes = F.sum("file_size")
    return (
        aggregate_per_file(df, partition_by)
        .groupBy(*partition_by)
        .agg(
            n_files.alias("n_files"),
            F.sum("file_rows").alias("n_rows"),
            F.min("file_rows").alias("min_file_rows"),
            F.max("file_rows").alias("max_file_rows"),
            n_bytes.alias("n_bytes"),
            ((n_files > 1) & (n_bytes < n_files * target_file_bytes)).alias(
                "fragmented"
            ),
            (n_bytes < min_partition_bytes).alias("undersized"),
        )
    )
