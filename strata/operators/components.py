"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest random priority that it is known to
be connected to, then relabels the edges. This removes a constant fraction of the nodes on average,
so even a long chain takes a logarithmic number of iterations, each on less data than the last
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from strata.operators.joins import lookup_join
from strata.plans.metrics import MetricsObserver
from strata.storage.scratch import materialize, workspace
from strata.workers import ship_package

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each bigint ``node`` in the edges (``a``, ``b``) to its ``component`` representative.

    Self-loops are ignored.
    """
    label_history: list[DataFrame] = []
    with workspace(edges.sparkSession) as scratch:
        while True:
            endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
            observer = MetricsObserver(
                edges.filter(col("a") != col("b")).select(*endpoints).distinct()
            )
            edges = scratch.materialize(observer.frame)
            num_tasks = max(1, ceil(observer.get() / edges_per_task))
            labels = _find_local_roots(edges, num_tasks, seed=len(label_history))
            if num_tasks == 1:
                break
            label_history.append(scratch.materialize(labels))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", label_history[-1], edges),
                "b",
                label_history[-1],
                edges,
            )

        for previous_labels in reversed(label_history):
            labels = _relabel_nodes(
                previous_labels,
                "component",
                scratch.materialize(labels),
                previous_labels,
            )
        return materialize(labels)


class UnionFind:
    """Union-find over array indices, for the subgraph processed by a single task."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each node's root, which is the smallest index in its component."""
        roots = self._parent[nodes]
        while (roots != (parents := self._parent[roots])).any():
            self._parent[nodes] = roots = parents
        return roots

    def link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Add edges and return a boolean mask of those that merged two components."""
        is_spanning_edge, pending = np.zeros(len(left), bool), np.arange(len(left))
        while len(pending):
            a, b = self.roots(left[pending]), self.roots(right[pending])
            pending, a, b = (values[a != b] for values in (pending, a, b))
            larger_roots, first_indices = np.unique(np.maximum(a, b), return_index=True)
            self._parent[larger_roots] = np.minimum(a, b)[first_indices]
            self.roots(larger_roots)
            is_spanning_edge[pending[first_indices]] = True
        return is_spanning_edge


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, skew_from: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(column, "_label"), column, skew_from=skew_from)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _find_local_roots(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable from it within any single partition.

    Edges are partitioned by both endpoints, so high-degree nodes do not cause skew.
    """

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches)
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        ranks = np.r_[rank_a, rank_b][first_indices]
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        union_find = UnionFind(len(nodes))
        union_find.link(*np.split(np.argsort(rank_order)[endpoint_indices], 2))
        roots = union_find.roots()
        yield pa.record_batch(
            [nodes, nodes[roots], ranks[roots]], ["node", "leader", "rank"]
        )

    ship_package(edges.sparkSession)
    partitioned = (
        edges.repartition(num_tasks, "a", "b") if num_tasks > 1 else edges.coalesce(1)
    )
    ranked = partitioned.select(
        "a",
        "b",
        *[
            xxhash64(lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in ("a", "b")
        ],
    )
    local_roots = ranked.mapInArrow(
        find_partition_roots, "node bigint, leader bigint, rank bigint"
    )
    return local_roots.groupBy("node").agg(min_by("leader", "rank").alias("component"))
