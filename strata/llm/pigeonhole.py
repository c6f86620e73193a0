"""Hamming-distance similarity join on fingerprints, using bit blocks as join keys.

By the pigeonhole principle, two fingerprints that differ in at most k bits match on at least one of
any k + 1 disjoint bit blocks. The same holds for the remaining bits, so an oversized bucket can be
split recursively on further blocks without losing a pair. Spark splits until every bucket fits in a
task, and each task keeps splitting until a bucket holds a few dozen fingerprints.

Each level multiplies the work by k + 1 and divides the bucket size by 2 ** block_width, so very
large tables need a small k.
"""

from collections.abc import Callable, Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    posexplode,
    struct,
)

from strata.llm.batches import Columns, map_batches
from strata.llm.hamming import ALL_BITS_MASK, split_mask, signed
from strata.operators.components import UnionFind
from strata.operators.joins import lookup_join
from strata.plans.metrics import MetricsObserver
from strata.session import create_local_dataframe, get_shuffle_partitions
from strata.storage.scratch import materialize

TASK_SIZE = 2_000_000

_MIN_SPLIT_SIZE = 500
_SMALL_BUCKET_SIZE = 96
_OUT_OF_GROUP_THRESHOLD = 384
_PAIRS_PER_BATCH = 1 << 18
_REFINEMENT_SCHEMA = "table int, finer array<struct<table int, mask bigint>>"


def find_spanning_pairs(
    fingerprints: DataFrame, max_distance: int, task_size: int = TASK_SIZE
) -> DataFrame:
    """Return enough pairs (``a``, ``b``) within ``max_distance`` to span each connected component.

    Only a few pairs are emitted per fingerprint. ``fingerprints`` must be a materialized table of
    distinct ``fingerprint`` values. Each task holds about ``task_size`` of them at a time.
    """
    return _search_pairs(fingerprints.select("fingerprint"), max_distance, task_size)


def find_cross_group_pairs(
    fingerprints: DataFrame, max_distance: int, task_size: int = TASK_SIZE
) -> DataFrame:
    """Return all pairs (``a``, ``b``) within ``max_distance`` whose bigint ``group`` differs."""
    return _search_pairs(
        fingerprints.select("fingerprint", "group"), max_distance, task_size
    )


def _search_pairs(
    fingerprints: DataFrame, max_distance: int, task_size: int
) -> DataFrame:
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    has_groups = "group" in fingerprints.columns
    partitioned_df, masks = _partition_buckets(fingerprints, max_distance, task_size)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if not (buffered := list(batches)):
            return
        tables, values, *groups = (
            column.to_numpy() for column in pa.Table.from_batches(buffered)
        )
        for table in np.unique(tables):
            table_values = values[tables == table]
            union_find = UnionFind(len(table_values))
            get_groups = (
                groups[0][tables == table].take if has_groups else union_find.roots
            )
            search_args = (
                table_values.view(np.uint64),
                np.arange(len(table_values)),
                masks[table],
            )
            for left, right in _find_close_pairs(
                *search_args, max_distance, get_groups
            ):
                selected = (
                    get_groups(left) != get_groups(right)
                    if has_groups
                    else union_find.link(left, right)
                )
                if selected.any():
                    yield np.sort(
                        [table_values[left[selected]], table_values[right[selected]]],
                        axis=0,
                    )

    return map_batches(
        partitioned_df, search_partition, "a bigint, b bigint"
    ).distinct()


def _partition_buckets(
    fingerprints: DataFrame, max_distance: int, task_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the rows, replicated once per hash ``table`` they belong to, and each table's bitmask.

    Rows in the same bucket land in the same partition. A bucket is split into further tables if it
    exceeds ``task_size`` or twice the average shuffle partition size.
    """
    spark = fingerprints.sparkSession
    columns = fingerprints.columns
    masks = []

    def add_tables(mask: int) -> list[tuple[int, int]]:
        masks.extend(refined_masks := _refine_mask(mask, max_distance))
        return list(
            enumerate(map(signed, refined_masks), len(masks) - len(refined_masks))
        )

    bucket = col("fingerprint").bitwiseAND(col("mask")).alias("bucket")
    block_masks = lit([mask for _, mask in add_tables(0)]).cast("array<bigint>")
    members = fingerprints.select(
        posexplode(block_masks).alias("table", "mask"), *columns
    )
    n_rows = fingerprints.count() * len(masks)
    n_partitions = get_shuffle_partitions(spark)
    max_bucket_size = max(
        min(task_size, max(2 * n_rows // n_partitions, _MIN_SPLIT_SIZE)),
        _SMALL_BUCKET_SIZE,
    )
    while True:
        oversized_counts = (
            members.groupBy("table", bucket)
            .count()
            .filter(col("count") > max_bucket_size)
        )
        observer = MetricsObserver(
            oversized_counts, total=F.sum("count"), tables=collect_set("table")
        )
        oversized_df = materialize(observer.frame)
        if not observer.get():
            n_tasks = max(n_partitions, ceil(n_rows / task_size))
            return members.repartition(n_tasks, "table", bucket).drop("mask"), masks
        n_rows += observer.get("total") * max_distance
        refinements = [
            (table, add_tables(masks[table]))
            for table in sorted(observer.get("tables"))
        ]
        splits = materialize(
            oversized_df.join(
                create_local_dataframe(spark, refinements, _REFINEMENT_SCHEMA), "table"
            ).drop("count")
        )
        members = lookup_join(
            members.select("*", bucket), splits, ["table", "bucket"]
        ).select(inline(coalesce("finer", array(struct("table", "mask")))), *columns)


@cache
def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the bits outside ``mask`` into blocks and return ``mask`` combined with each block."""
    return [
        mask | block for block in split_mask(ALL_BITS_MASK ^ mask, max_distance + 1)
    ]


@cache
def _get_pair_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size, 1)


def _find_close_pairs(
    values: np.ndarray,
    members: np.ndarray,
    mask: int,
    max_distance: int,
    get_groups: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of ``members`` that match on ``mask`` and are within ``max_distance``.

    The output includes every cross-group pair and may include some same-group pairs.
    """
    members = members.take(np.argsort(values.take(members) & np.uint64(mask)))
    fingerprints = values.take(members)
    groups = get_groups(members)
    starts = np.flatnonzero(np.r_[True, np.diff(fingerprints & np.uint64(mask)) != 0])
    sizes = np.diff(starts, append=len(members))
    is_out_of_group = groups != np.repeat(groups[starts + sizes // 2], sizes)
    n_out_of_group = np.add.reduceat(is_out_of_group, starts, dtype=np.int64)
    is_small = (n_out_of_group > 0) & (sizes <= _SMALL_BUCKET_SIZE)
    is_large = n_out_of_group > _OUT_OF_GROUP_THRESHOLD

    for size in np.flatnonzero(np.bincount(sizes[is_small])).tolist():
        bucket_starts, (left, right) = starts[
            is_small & (sizes == size)
        ], _get_pair_indices(size)
        for chunk in np.array_split(
            bucket_starts, ceil(len(bucket_starts) * len(left) / _PAIRS_PER_BATCH)
        ):
            block = fingerprints[np.arange(size)[:, None] + chunk]
            matches = np.flatnonzero(
                np.bitwise_count(block[left] ^ block[right]) <= max_distance
            )
            if len(matches):
                pair, bucket = np.divmod(matches, len(chunk))
                yield members[chunk[bucket] + left[pair]], members[
                    chunk[bucket] + right[pair]
                ]

    # A dense cluster is mostly one group, so only compare out-of-group members against the bucket.
    for bucket in np.flatnonzero((n_out_of_group > 0) & ~is_small & ~is_large):
        positions = np.arange(starts[bucket], starts[bucket] + sizes[bucket])
        probes = positions[is_out_of_group[positions]]
        for chunk in np.array_split(
            positions, ceil(len(probes) * len(positions) / _PAIRS_PER_BATCH)
        ):
            matches = (
                np.bitwise_count(fingerprints[probes, None] ^ fingerprints[chunk])
                <= max_distance
            )
            probe_idx, candidate_idx = np.divmod(np.flatnonzero(matches), len(chunk))
            yield members[probes[probe_idx]], members[chunk[candidate_idx]]

    large_bucket_members = members[np.repeat(is_large, sizes)]
    for refined_mask in (
        _refine_mask(mask, max_distance) if len(large_bucket_members) else ()
    ):
        yield from _find_close_pairs(
            values, large_bucket_members, refined_mask, max_distance, get_groups
        )
