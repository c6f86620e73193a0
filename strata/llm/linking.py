"""Connect the similar texts in each candidate set (``circle``) without creating a row per pair.

Texts that share a passage appear together in many candidate sets, but few of them are similar. Each
set is therefore assigned a blocking key (``home``) that most overlapping sets share, and a text is
shuffled once to each block that holds any of its sets. A task reads one or two bounded chunks of a
block, compares each pair once, and emits only edges between previously disconnected groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    least,
    lit,
    size,
)

from strata.llm.batches import Columns, map_batches
from strata.llm.edits import are_similar
from strata.llm.letters import CharClassBatch
from strata.llm.screening import (
    TILE_SIZE,
    SimilarityPrefilter,
    iter_cross_group_pairs,
    assign_tiles,
    rebatch_by_tile,
)
from strata.llm.texts import Texts, sizes_to_offsets
from strata.operators.joins import lookup_join, bloom_prefilter

_PART_BYTES = 4 << 20
_PAIRS_PER_BATCH = 1 << 16


def build_candidate_nodes(
    candidate_sets: DataFrame, signatures: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``group``, ``circles``, signature and ``text`` for each (``home``, ``node``).

    A candidate set's ``home`` is the smallest node that shares any set with its own smallest node.
    """
    memberships = candidate_sets.groupBy("node", "group", "smallest").agg(
        collect_set("circle").alias("some")
    )
    blocking_keys = (
        candidate_sets.groupBy("node").agg(F.min("smallest")).toDF("smallest", "home")
    )
    nodes = (
        lookup_join(memberships, blocking_keys, "smallest", skew_from=candidate_sets)
        .groupBy(coalesce("home", "smallest").alias("home"), "node", "group")
        .agg(array_distinct(flatten(collect_list("some"))).alias("circles"))
    )
    for attributes in signatures.drop("text"), texts:
        nodes = nodes.join(
            bloom_prefilter(attributes, candidate_sets, "node").hint("merge"), "node"
        )
    return nodes


def build_comparison_tiles(suspects: DataFrame, side: int = TILE_SIZE) -> DataFrame:
    """Build tiles that cover each cross-group pair of nodes in a ``home`` block exactly once.

    Each block is split into chunks of about ``side`` nodes, or fewer if the texts are long.
    """
    row_bytes = greatest(col("length") + 8 * size("circles"), lit(_PART_BYTES // side))
    tiles = assign_tiles(
        suspects, "home", least(row_bytes, lit(_PART_BYTES)), _PART_BYTES
    )
    return tiles.select("tile", "side", "home", "node")


def linked(
    tiles: DataFrame, suspects: DataFrame, min_similarity: float, tasks: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the same components as all similar pairs in the tiles."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, rebatch_by_tile(_slice_batches(batches))):
            if edges := list(_find_spanning_edges(batch, min_similarity)):
                yield [batch["node"].take(list(endpoints)) for endpoints in zip(*edges)]

    partitioned = tiles.join(suspects.hint("merge"), ["home", "node"]).repartition(
        tasks, "tile"
    )
    return map_batches(
        partitioned.sortWithinPartitions("tile", "side"),
        find_edges,
        "a bigint, b bigint",
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).to_batches(TILE_SIZE)


def _find_spanning_edges(
    batch: pa.RecordBatch, min_similarity: float
) -> Iterator[tuple[int, int]]:
    texts = Texts.of(batch["text"])
    groups = batch["group"].to_numpy().copy()
    prefilter = SimilarityPrefilter(batch, min_similarity)
    char_classes = CharClassBatch(texts)
    strings = texts.strings()
    for a, b in _generate_candidate_pairs(batch):
        is_cross_group = groups[a] != groups[b]
        a, b = prefilter.likely(a[is_cross_group], b[is_cross_group])
        is_candidate = char_classes.may_be_similar(a, b, min_similarity)
        for x, y in zip(a[is_candidate].tolist(), b[is_candidate].tolist()):
            if groups[x] != groups[y] and are_similar(
                strings[x], strings[y], min_similarity
            ):
                groups[groups == groups[y]] = groups[x]
                yield x, y


def _generate_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct index pairs of sorted rows sharing a tile and candidate set but not a side."""
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    row_indices = batch["circles"].value_parent_indices().to_numpy()
    set_keys = batch["circles"].flatten().to_numpy() ^ tiles[row_indices]
    order = np.argsort(set_keys, kind="stable")
    row_indices = row_indices[order]
    set_keys = set_keys[order]

    # Deduplicate pairs with a flattened adjacency matrix for each tile.
    tile_starts = np.searchsorted(tiles, tiles)
    bounds = sizes_to_offsets(np.searchsorted(tiles, tiles, "right") - tile_starts)
    adjacency = np.zeros(bounds[-1], bool)
    row_offsets = bounds[:-1] - tile_starts
    for a, b in iter_cross_group_pairs(set_keys, sides[row_indices]):
        adjacency[row_offsets[row_indices[a]] + row_indices[b]] = True
    pair_indices = np.flatnonzero(adjacency)
    for start in range(0, len(pair_indices), _PAIRS_PER_BATCH):
        chunk = pair_indices[start : start + _PAIRS_PER_BATCH]
        a = np.searchsorted(bounds, chunk, "right") - 1
        yield a, chunk - row_offsets[a]
