"""Prefilter false-positive candidate pairs from bucket collisions before they are shuffled.

False positives grow quadratically with corpus size. Each task therefore receives a compact
signature per bucket member, generates pairs locally, and emits only those that may be similar. The
unit of work is a ``tile``: a bounded set of nodes that are compared when their ``group`` differs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from strata.llm.batches import Columns, map_batches, iter_text_slices
from strata.llm.buckets import (
    LONG_TEXT_LENGTH,
    SKETCH_WORDS,
    compute_sketches,
    sketches_match,
)
from strata.llm.letters import (
    NUM_CHAR_CLASSES,
    WORD_BITS,
    max_edit_distance,
    encode_char_classes,
    build_class_bitmasks,
)
from strata.llm.texts import Texts, sizes_to_offsets, mix64
from strata.operators.components import UnionFind

TILE_SIZE = 1024

_PAIRS_PER_BATCH = 1 << 15
# A connected component is large if it contains at least this fraction of its tile's nodes.
_SKETCH_LENGTH_RATIO = 1 / 8
# Prefix and suffix length compared for short texts: one character per bit of a machine word.
_AFFIX_LENGTH = WORD_BITS


def build_text_signatures(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Build the prefilter signature of each ``node``.

    It holds the ``length``, a ``sketch`` if it could match a long text, and the ``text`` if short.
    """

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, chunk in iter_text_slices(batches, 1 << 18):
            lengths = pc.utf8_length(chunk.arrow()).to_numpy()
            needs_sketch = lengths > LONG_TEXT_LENGTH * min_similarity
            sketches = compute_sketches(Texts.of(chunk.arrow().filter(needs_sketch)))
            packed_sketches = Texts(
                sketches.tobytes(), sizes_to_offsets(needs_sketch * 8 * SKETCH_WORDS)
            )
            short_texts = pc.if_else(lengths <= LONG_TEXT_LENGTH, chunk.arrow(), None)
            yield [
                rows["node"],
                lengths,
                packed_sketches.arrow(pa.large_binary()),
                short_texts,
            ]

    return map_batches(
        texts, compute_signatures, "node bigint, length int, sketch binary, text string"
    )


def build_leader_tiles(members: DataFrame, side: int = TILE_SIZE) -> DataFrame:
    """Build tiles pairing each ``node`` with its ``leader``, deduplicating pairs across buckets."""
    rank = row_number().over(Window.partitionBy("leader").orderBy("node")) - 1
    pairs = members.select("leader", "node").distinct().withColumn("rank", rank)
    tile_nodes = when(col("rank") % side == 0, array("node", "leader")).otherwise(
        array("node")
    )
    tile_id = xxhash64("leader", floor(col("rank") / side))
    return pairs.select(
        tile_id.alias("tile"), posexplode(tile_nodes).alias("group", "node")
    )


def build_cross_group_tiles(members: DataFrame, side: int = TILE_SIZE) -> DataFrame:
    """Build tiles covering every pair of nodes that share a ``bucket`` but not a ``group``.

    A bucket of up to ``side`` nodes becomes one tile with the same id. ``first`` is the bucket's
    minimum node id.
    """
    tiles = assign_tiles(members, "bucket", lit(1), side)
    return tiles.select("tile", "group", "node", "bucket", "first")


def assign_tiles(
    members: DataFrame, key: str, weight: Column, max_weight: int
) -> DataFrame:
    """Assign members to tiles, returning one row per member and ``tile``.

    Two members with the same ``key`` and different groups appear on different ``side``s of exactly
    one tile. A key whose total weight exceeds ``max_weight`` is hashed into blocks, and each pair
    of blocks forms a tile. The largest group gets its own blocks, which need not be compared with
    each other.
    """
    group_stats = members.groupBy(key, "group").agg(
        F.sum(weight).alias("weight"), F.min("node").alias("first")
    )
    key_stats = group_stats.groupBy(key).agg(
        F.sum("weight").alias("size"),
        F.max("weight").alias("main_size"),
        F.min("first").alias("first"),
        F.max(struct("weight", "group"))["group"].alias("main"),
    )
    n_minor_blocks = ceil((col("size") - col("main_size")) / max_weight)
    n_main_blocks = ceil(col("main_size") / max_weight)
    is_main = col("group") == col("main")
    node_hash = xxhash64("node")
    block_id = when(is_main, -1 - pmod(node_hash, n_main_blocks)).otherwise(
        pmod(node_hash, n_minor_blocks)
    )
    paired_blocks = sequence(
        when(is_main, 0).otherwise(-n_main_blocks), n_minor_blocks - 1
    )

    is_split = col("size") > max_weight
    own_block = col("own")
    other_block = col("other")
    block_pair_id = xxhash64(
        key, least(own_block, other_block), greatest(own_block, other_block)
    )
    return (
        members.join(key_stats.filter("size > main_size"), key)
        .withColumn("own", block_id)
        .withColumn(
            "other", explode(when(is_split, paired_blocks).otherwise(array(own_block)))
        )
        .withColumn("tile", when(is_split, block_pair_id).otherwise(col(key)))
        .withColumn(
            "side", when(own_block == other_block, col("group")).otherwise(own_block)
        )
    )


def screened(
    tiles: DataFrame, outlines: DataFrame, min_similarity: float, tasks: int
) -> DataFrame:
    """Return each tile's candidate pairs (``a`` < ``b``) with most false positives removed."""

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in filter(len, rebatch_by_tile(batches)):
            nodes = rows["node"].to_numpy()
            prefilter = SimilarityPrefilter(rows, min_similarity)
            for pairs in iter_cross_group_pairs(
                rows["tile"].to_numpy(), rows["group"].to_numpy()
            ):
                a, b = prefilter.likely(*pairs)
                yield [np.minimum(nodes[a], nodes[b]), np.maximum(nodes[a], nodes[b])]

    return map_batches(
        _partition_tiles(tiles, outlines, tasks), filter_pairs, "a bigint, b bigint"
    )


def circles_of(
    tiles: DataFrame, outlines: DataFrame, min_similarity: float, tasks: int
) -> DataFrame:
    """Find connected components of each tile's ``screened`` pairs, emitting nodes instead of pairs.

    Each row has a ``node``, its ``group``, its component id (``circle``) and the component's
    ``smallest`` node. The id is a hash of the members, so it is stable across tiles. The large
    components of a split bucket are merged under the bucket's id and smallest node, so the number
    of components per node does not grow with the number of blocks it is compared with.
    """

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in filter(len, rebatch_by_tile(batches)):
            tile_ids, groups, nodes, buckets, bucket_min_nodes = (
                rows[name].to_numpy()
                for name in ("tile", "group", "node", "bucket", "first")
            )
            prefilter = SimilarityPrefilter(rows, min_similarity)
            union_find = UnionFind(len(rows))
            for a, b in iter_cross_group_pairs(tile_ids, groups):
                roots = union_find.roots()
                unconnected = np.flatnonzero(roots[a] != roots[b])
                union_find.link(*prefilter.likely(a[unconnected], b[unconnected]))
            roots, component_ids, min_nodes = (
                union_find.roots(),
                np.zeros_like(nodes),
                nodes.copy(),
            )
            np.add.at(component_ids, roots, mix64(nodes.view(np.uint64)).view(np.int64))
            np.minimum.at(min_nodes, roots, nodes)
            component_sizes = np.bincount(roots)[roots]
            tile_sizes = np.searchsorted(tile_ids, tile_ids, "right") - np.searchsorted(
                tile_ids, tile_ids
            )
            should_merge = (tile_ids != buckets) & (
                component_sizes >= _SKETCH_LENGTH_RATIO * tile_sizes
            )
            component_ids, min_nodes = np.where(
                should_merge,
                (buckets, bucket_min_nodes),
                (component_ids[roots], min_nodes[roots]),
            )
            yield [
                column[component_sizes > 1]
                for column in (component_ids, min_nodes, groups, nodes)
            ]

    schema = "circle bigint, smallest bigint, `group` bigint, node bigint"
    return map_batches(
        _partition_tiles(tiles, outlines, tasks), find_components, schema
    )


def _partition_tiles(tiles: DataFrame, outlines: DataFrame, tasks: int) -> DataFrame:
    partitioned_df = tiles.join(outlines, "node").repartition(tasks, "tile")
    return partitioned_df.sortWithinPartitions("tile", "group")


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        (rows,) = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        tile_ids = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def iter_cross_group_pairs(
    tiles: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all sorted rows that share a tile but not a group."""
    run_ids = np.cumsum(
        np.r_[False, (tiles[1:] != tiles[:-1]) | (groups[1:] != groups[:-1])]
    )
    next_group_starts = np.searchsorted(run_ids, run_ids, "right")
    pair_counts = np.searchsorted(tiles, tiles, "right") - next_group_starts
    offsets = sizes_to_offsets(pair_counts)
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // _PAIRS_PER_BATCH, prepend=-1))
    for start, stop in pairwise([*batch_starts, len(tiles)]):
        a = np.repeat(np.arange(start, stop), pair_counts[start:stop])
        yield a, next_group_starts[a] + np.arange(
            offsets[start], offsets[stop]
        ) - offsets[a]


class SimilarityPrefilter:
    """Filter row pairs in a batch down to those whose text signatures may be similar."""

    def __init__(self, rows: pa.RecordBatch, min_similarity: float):
        self._min_similarity = min_similarity
        self._lengths = rows["length"].to_numpy()
        sketches = Texts.of(rows["sketch"])
        is_short = self._lengths <= LONG_TEXT_LENGTH
        self._words = np.zeros((len(rows), SKETCH_WORDS), np.uint64)
        self._words[sketches.sizes > 0] = sketches.data.view(np.uint64).reshape(
            -1, SKETCH_WORDS
        )
        self._ends = _ends(
            Texts.of(rows["text"].filter(is_short)), self._lengths * is_short
        )

    def likely(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_lengths = np.maximum(self._lengths[a], self._lengths[b])
        max_edits = max_edit_distance(max_lengths, self._min_similarity)
        has_similar_length = np.abs(self._lengths[a] - self._lengths[b]) <= max_edits
        long_idx = np.flatnonzero(has_similar_length & (max_lengths > LONG_TEXT_LENGTH))
        short_idx = np.flatnonzero(
            has_similar_length & (max_lengths <= LONG_TEXT_LENGTH)
        )
        for affixes in self._ends:
            if len(short_idx):
                short_idx = short_idx[
                    _edit_distance_lower_bound(affixes, a[short_idx], b[short_idx])
                    <= max_edits[short_idx]
                ]
        candidates = np.r_[
            short_idx,
            long_idx[
                sketches_match(self._words[a[long_idx]], self._words[b[long_idx]])
            ],
        ]
        return a[candidates], b[candidates]


def _ends(texts: Texts, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded character classes of each text's prefix and suffix."""
    char_classes = encode_char_classes(texts)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(char_classes, _AFFIX_LENGTH), _AFFIX_LENGTH
    )
    offsets = sizes_to_offsets(lengths)
    in_bounds = np.arange(_AFFIX_LENGTH) < lengths[:, None]
    return (
        windows[offsets[:-1] + _AFFIX_LENGTH] * in_bounds,
        windows[offsets[1:]] * in_bounds[:, ::-1],
    )


def _edit_distance_lower_bound(
    affixes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return a lower bound on edit distance from the prefixes or suffixes at rows ``a`` and ``b``.

    The bound is the number of characters outside a longest common subsequence, computed with a
    bit-parallel algorithm (Hyyrö, 2004).
    """
    unique_rows, inverse = np.unique(a, return_inverse=True)
    bitmasks = build_class_bitmasks(affixes[unique_rows])
    unmatched = ~np.zeros(len(a), np.uint64)
    mask_offsets = inverse * NUM_CHAR_CLASSES
    for column in np.ascontiguousarray(affixes[b].T):
        matches = unmatched & bitmasks.take(mask_offsets + column)
        unmatched = (unmatched + matches) | (unmatched ^ matches)
    return np.bitwise_count(unmatched)
