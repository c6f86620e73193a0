"""Size checks for broadcasting data that can grow, and limits on task size."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length

from strata.functions.columns import quoted
from strata.session import get_shuffle_partitions, tuned

_ESTIMATE_SAFETY_FACTOR = 16
_MAX_EXPANSION_FACTOR = 16

# Rows expand to about ten times their Parquet size when sorted or hashed in memory.
_TASK_SCAN_BYTES = 32 << 20
_TASK_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which ignores filter selectivity and runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_size_statistics(df: DataFrame) -> bool:
    """Return whether size statistics exist. Without them, the estimate is in the exabytes."""
    return estimated_bytes(df) < 1 << 60


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate is of compressed bytes. Unless it is far below the limit, the rows are therefore
    measured too, and may take only a few times the limit in memory.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimate = estimated_bytes(df)
    if estimate > threshold or estimate * _ESTIMATE_SAFETY_FACTOR <= threshold:
        return estimate <= threshold
    return _measure_bytes(df) <= _MAX_EXPANSION_FACTOR * threshold


def _measure_bytes(df: DataFrame) -> int:
    byte_lengths = [
        octet_length(quoted(n))
        for n, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *total_lengths = df.agg(count("*"), *map(F.sum, byte_lengths)).first()
    return 8 * row_count * (len(df.columns) + 1) + sum(
        length or 0 for length in total_lengths
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def limit_task_size(
    spark: SparkSession, shuffled_rows: int = 0
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes for jobs whose tasks hold all their rows in memory."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    settings = {}
    if max_partition_bytes > _TASK_SCAN_BYTES:
        settings["spark.sql.files.maxPartitionBytes"] = str(_TASK_SCAN_BYTES)
    if (num_tasks := shuffled_rows // _TASK_ROWS) > get_shuffle_partitions(spark):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_tasks
        )
    return tuned(spark, settings)
