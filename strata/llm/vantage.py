"""Find all fingerprint pairs within a Hamming distance using vantage-point trees.

Each node splits its fingerprints at a radius around a vantage point. By the triangle inequality,
two fingerprints at most ``margin`` apart differ by at most ``margin`` in their distance to that
point. Extending the inner branch by ``margin`` therefore puts both members of every close pair in
one branch, so no cross-branch comparisons are needed. Spark builds the top levels of each tree
until its branches (overlapping shards) fit in a task, and each task builds the remaining levels.

Overlap compounds at each level, so the margin must be small. We therefore build a few trees, each
measuring distance on a subset of the bits: a pair that differs in three bits differs in at most one
bit in one of the two halves, so the tree for that half finds it with a margin of 1. This scales as
roughly n^1.25, compared with n^1.6 for a single tree with a margin of 3.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    percentile,
    sequence,
    transform,
    when,
)

from strata.llm.hamming import ALL_BITS_MASK, split_mask, signed
from strata.operators.components import UnionFind
from strata.operators.joins import lookup_join
from strata.plans.metrics import MetricsObserver
from strata.session import get_shuffle_partitions
from strata.storage.scratch import materialize
from strata.workers import ship_package

SHARD_SIZES = (500, 500_000)

# Walsh codes differ in half their bits, so distances to them are uncorrelated and each tree level
# splits in a new direction. Every other code has one bit flipped in each half. Otherwise, all of a
# fingerprint's distances would have the same parity, and the even ones would keep being replicated.
_TOP_VANTAGE_POINTS = [
    sum((code & bit).bit_count() % 2 << bit for bit in range(64))
    ^ (0x6A09E667F3BCC908, 0x6A09E666F3BCC909)[code % 2]
    for code in range(32)
]
_LEVELS_PER_PASS = 8
_BRANCH_FRACTION = 0.57
_LEAF_SIZE = 192
_PAIR_BATCH_SIZE = 1 << 21


def find_neighbor_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_sizes: tuple[int, int] = SHARD_SIZES,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each shard
    finds all its pairs but emits at most one edge per fingerprint, even for dense clusters. Shards
    are sized within ``shard_sizes`` to keep executors busy; their size does not affect the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    tree_masks = split_mask(ALL_BITS_MASK, max_distance // 2 + 1)
    margin = max_distance // len(tree_masks)

    def find_shard_edges(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        values = np.sort(shard["fingerprint"].to_numpy())
        metrics = [(key[0].as_py() & ALL_BITS_MASK, margin)] * 3 + [
            (ALL_BITS_MASK, max_distance)
        ] * 3
        roots = _link_close_pairs(values.view(np.uint64), metrics, max_distance).roots()
        is_non_root = roots != np.arange(len(values))
        return pa.table({"a": values[is_non_root], "b": values[roots[is_non_root]]})

    spark = fingerprints.sparkSession
    ship_package(spark)
    rows_per_partition = (
        fingerprints.count() * len(tree_masks) // get_shuffle_partitions(spark)
    )
    root_shards = fingerprints.select(
        explode(lit([signed(mask) for mask in tree_masks]).cast("array<bigint>")).alias(
            "tree"
        ),
        lit(1).cast("bigint").alias("shard"),
        "fingerprint",
    )
    shards = _split_oversized_shards(
        root_shards, margin, int(np.clip(rows_per_partition, *shard_sizes))
    )
    return shards.groupBy("tree", "shard").applyInArrow(
        find_shard_edges, "a bigint, b bigint"
    )


def _split_oversized_shards(
    members: DataFrame, margin: int, target_size: int
) -> DataFrame:
    """Split each shard ``s`` into ``2s`` and ``2s + 1`` while it is well above ``target_size``."""
    for vantage_points in batched(_TOP_VANTAGE_POINTS, _LEVELS_PER_PASS):
        distances = [
            bit_count(
                col("fingerprint").bitwiseXOR(signed(point)).bitwiseAND(col("tree"))
            )
            for point in vantage_points
        ]
        observer = MetricsObserver(
            _compute_split_radii(members, distances, margin, target_size)
        )
        radii = materialize(observer.frame)
        if not observer.get():
            break
        members = lookup_join(members, radii, ["tree", "shard"])
        for level, distance in enumerate(distances):
            radius = col("radii")[level]
            shard = col("shard")
            first_child = 2 * shard + (distance > radius + margin).cast("int")
            last_child = 2 * shard + (distance > radius).cast("int")
            branches = coalesce(sequence(first_child, last_child), array(shard))
            members = members.withColumn("shard", explode(branches))
        members = members.drop("radii")
    return members


def _compute_split_radii(
    members: DataFrame, distances: Sequence[Column], margin: int, target_size: int
) -> DataFrame:
    """Compute per-level radii for oversized shards, null where no split is needed or possible."""
    quartile_exprs = [
        percentile(d, [0.25, 0.5, 0.75]).cast("array<int>") for d in distances
    ]
    shard_stats = members.groupBy("tree", "shard").agg(
        count("*").alias("count"), array(*quartile_exprs).alias("quartiles")
    )

    def choose_radius(quartiles: Column, level: Column) -> Column:
        needs_split = col("count") * F.pow(lit(_BRANCH_FRACTION), level) > target_size
        can_split = (quartiles[0] <= quartiles[1] - margin) & (
            quartiles[2] > quartiles[1]
        )
        return when(needs_split & can_split, quartiles[1] - margin)

    oversized_shards = shard_stats.filter(col("count") > 2 * target_size)
    radii = oversized_shards.select(
        "tree", "shard", transform("quartiles", choose_radius).alias("radii")
    )
    return radii.filter(exists("radii", lambda radius: radius.isNotNull()))


def _link_close_pairs(
    values: np.ndarray, metrics: Sequence[tuple[int, int]], max_distance: int
) -> UnionFind:
    """Link all pairs that are within ``max_distance`` and within the margin of every metric.

    Each metric is a ``(mask, margin)`` tuple, where the mask selects the bits to compare.
    """
    union_find = UnionFind(len(values))
    rng = np.random.default_rng(0)
    stack = [np.arange(len(values))]
    while stack:
        node = stack.pop()
        if not np.ptp(union_find.roots(node)):
            continue
        node_values = values[node]
        if len(node) > _LEAF_SIZE and (branches := _split(node_values, metrics, rng)):
            stack += [node[branch] for branch in branches]
            continue
        batch_rows = max(1, _PAIR_BATCH_SIZE // len(node))
        for start in range(0, len(node), batch_rows):
            distances = np.bitwise_count(
                node_values[start : start + batch_rows, None] ^ node_values[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(node) - start
            )
            if (is_ordered := left < right).any():
                union_find.link(
                    node[start + left[is_ordered]], node[start + right[is_ordered]]
                )
    return union_find


def _split(
    values: np.ndarray, metrics: Sequence[tuple[int, int]], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return inner and outer branch masks for the first metric that reduces comparisons, if any."""
    for mask, margin in metrics:
        vantage_point = rng.bit_generator.random_raw()
        distances = np.bitwise_count(
            (values ^ np.uint64(vantage_point)) & np.uint64(mask)
        )
        cumulative_counts = np.bincount(distances, minlength=65 + margin).cumsum()
        remaining_pairs = (
            cumulative_counts[margin:] ** 2
            + (len(values) - cumulative_counts[:65]) ** 2
        )
        radius = remaining_pairs.argmin()
        if remaining_pairs[radius] < 0.9 * len(values) ** 2:
            return distances <= radius + margin, distances > radius
    return None
