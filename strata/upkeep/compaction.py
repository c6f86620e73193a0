"""Compaction of the small files produced by repeated appends."""

import logging
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size

from strata.storage.layout import MEBIBYTE, Partition, fixed_files, build_partition_key
from strata.storage.table import Table
from strata.upkeep.health import HEALTHY_FILE_BYTES

log = logging.getLogger(__name__)

# Files below this fraction of the target size are compaction candidates.
_SMALL_FILE_RATIO = 0.75

# Partitions with the most data to compact each get a separate job, avoiding a shuffle and sort.
_OWN_JOB_BYTES = 8 * MEBIBYTE
_MAX_SEPARATE_JOBS = 64


def compact(table: Table, target_bytes: int = HEALTHY_FILE_BYTES) -> set[Partition]:
    """Compact the small files in each partition and return the compacted partitions.

    Large files are not rewritten, so the cost scales with the small files rather than the table.
    Each partition gets files of one to two times ``target_bytes``, or a single smaller file. All
    are committed in one write, so an interruption cannot lose or duplicate rows.
    """
    fragmented = (
        table.files()
        .filter(col("length") < target_bytes * _SMALL_FILE_RATIO)
        .groupBy(build_partition_key(table.partition_by))
        .agg(collect_list("file").alias("files"), F.sum("length").alias("size"))
        .filter(size("files") > 1)
        .collect()
    )
    dfs_by_folder = {}
    shared_job_files = []
    target_file_counts = {}
    for partition, files, total_bytes in sorted(fragmented, key=lambda row: -row.size):
        n_files = max(1, total_bytes // target_bytes)
        if total_bytes >= _OWN_JOB_BYTES and len(dfs_by_folder) < _MAX_SEPARATE_JOBS:
            dfs_by_folder[dirname(files[0])] = _coalesce_or_repartition(
                table.read_files(files), n_files
            )
        else:
            shared_job_files += files
            target_file_counts[tuple(partition)] = n_files
    if small_files := [file for _, files, _ in fragmented for file in files]:
        shared_job_df = table.read_files(shared_job_files) if shared_job_files else None
        table.replace_files(
            "compact",
            small_files,
            shared_job_df,
            fixed_files(target_file_counts),
            by_folder=dfs_by_folder,
        )
    log.info(
        "%s: merged %d files in %d partitions",
        table.path,
        len(small_files),
        len(fragmented),
    )
    return {tuple(partition) for partition, _, _ in fragmented}


def _coalesce_or_repartition(df: DataFrame, n_partitions: int) -> DataFrame:
    """Coalesce to ``n_partitions``, shuffling only if the input has too few partitions."""
    return (
        df.coalesce(n_partitions)
        if df.rdd.getNumPartitions() >= n_partitions
        else df.repartition(n_partitions)
    )
