"""Locality-sensitive hashing (LSH) to find near-duplicate candidates without comparing all pairs.

The strategy depends on the length of the longer text in a pair. Up to 14 characters, similar texts
are guaranteed to collide on a common subsequence. Longer texts collide if they match on any of 128
bands of MinHash values over their byte shingles. This is probabilistic: with Jaccard similarity J
and r values per band, the false negative rate is about (1 - J**r)**128. For r = 3 that is 1% at
J = 1/3 (a quarter of the words replaced) and 4e-8 at J = 1/2.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count
from math import ceil, inf, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from strata.llm.batches import Columns, map_batches, slice_by_bytes, iter_text_slices
from strata.llm.texts import Texts, sizes_to_offsets, mix64
from strata.session import get_shuffle_partitions
from strata.storage.scratch import Workspace, workspace

LONG_TEXT_LENGTH = 128
SKETCH_WORDS = 16

_TINY_TEXT_LENGTH = 14
_LONG_SHINGLE_BYTES = 8
# Each tier is (exclusive min length, inclusive max length, shingle bytes, hashes per band).
_LENGTH_TIERS = (
    (_TINY_TEXT_LENGTH, 32, 3, 4),
    (32, LONG_TEXT_LENGTH, 6, 3),
    (LONG_TEXT_LENGTH, inf, _LONG_SHINGLE_BYTES, 3),
)
_NUM_BANDS = 128
_BANDS_PER_BATCH = 32
_ENTRIES_PER_TASK = 2_000_000
_BYTES_PER_BATCH = 1 << 18
_PREFILTER_BITS = 22

# Entry bit layout, high to low: bucket key, length bin, low bits of the node ID.
_GRADE_BITS, _NODE_BITS = 11, 16
_LENGTH_BINS_PER_DOUBLING = 64

# 1/15 of a sketch's 128 values, plus the expected chance matches among the rest.
_MIN_SKETCH_MATCHES = 9
_EMPTY_HASH = np.uint32(0xFFFFFFFF)


def find_lsh_buckets(
    texts: DataFrame,
    min_similarity: float,
    output_workspace: Workspace,
    rows: int | None = None,
) -> DataFrame:
    """Pair the smallest node (``leader``) of each multi-text ``bucket`` with every other ``node``.

    ``texts`` must be materialized, with a bigint ``node`` and a non-empty ``text``. Bucket size is
    not capped; ``crowded`` marks buckets with multiple nodes besides the leader. Bands are shuffled
    in batches to reduce peak disk usage. Pass an approximate row count as ``rows`` to skip counting.
    """
    num_entries = (texts.count() if rows is None else rows) * _BANDS_PER_BATCH
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        ceil(num_entries / _ENTRIES_PER_TASK),
    )
    with workspace(texts.sparkSession) as temp_workspace:
        bucket_dfs = []
        for start in range(0, _NUM_BANDS, _BANDS_PER_BATCH):
            entries_df = _partition_entries(
                texts,
                range(start, start + _BANDS_PER_BATCH),
                min_similarity,
                num_partitions,
            )
            bucket_dfs.append(
                temp_workspace.materialize(
                    _group_into_buckets(entries_df, min_similarity)
                )
            )
        return output_workspace.materialize(
            reduce(DataFrame.union, bucket_dfs).distinct()
        )


def compute_sketches(texts: Texts) -> np.ndarray:
    """Return a uint64 row per text, packing one byte each of 128 MinHashes that no band uses."""
    minhashes = _compute_binned_minhashes(
        texts, _LONG_SHINGLE_BYTES, range(-8 * SKETCH_WORDS, 0)
    )
    return (
        (minhashes >> 8)
        .astype(np.uint8)
        .T.ravel()
        .view(np.uint64)
        .reshape(-1, SKETCH_WORDS)
    )


def sketches_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether each pair's estimated Jaccard similarity is at least 1/15.

    Below that threshold, band collisions are coincidental.
    """
    diff_bits = a ^ b
    for shift in 1, 2, 4:
        diff_bits |= diff_bits >> shift
    num_mismatches = np.bitwise_count(diff_bits & 0x0101010101010101).sum(axis=1)
    return 8 * SKETCH_WORDS - num_mismatches >= _MIN_SKETCH_MATCHES


def _compute_minhashes(texts: Texts, run_bytes: int, seeds: range) -> np.ndarray:
    """Return the MinHash for each seed and text, over shingles of ``run_bytes`` bytes."""
    shingles = texts.gram_hashes(run_bytes)
    multipliers = mix64(np.array(seeds, np.int64).view(np.uint64)).astype(np.uint32) | 1
    minhashes = np.empty((len(seeds), len(texts)), np.uint32)
    hashes = np.empty_like(shingles)
    for multiplier, row in zip(multipliers, minhashes):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=hashes), texts.offsets[:-1], out=row
        )
    return minhashes


def _compute_binned_minhashes(texts: Texts, run_bytes: int, seeds: range) -> np.ndarray:
    """Compute MinHash values without hashing a long text once per seed.

    The collision probability is the same as for ``_compute_minhashes``. One hash distributes the
    shingles over one bin per seed, and each bin keeps its minimum. Further hashes fill any empty
    bins (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching").
    """
    shingles = texts.gram_hashes(run_bytes)
    sizes = texts.sizes
    num_bins = len(seeds)
    minhashes = np.full((len(texts), num_bins), _EMPTY_HASH)
    pending = np.arange(len(texts))
    multipliers = (
        xxh3_64_intdigest(b"%d" % seeds.start, attempt) >> 32 | 1 for attempt in count()
    )
    while len(pending):
        hashes = shingles * np.uint32(next(multipliers))
        bin_indices = np.repeat(np.arange(0, len(pending) * num_bins, num_bins), sizes)
        bin_indices += (hashes >> 16) * num_bins >> 16
        bin_minima = np.full((len(pending), num_bins), _EMPTY_HASH)
        np.minimum.at(bin_minima.ravel(), bin_indices, hashes)
        signatures = minhashes.take(pending, axis=0)
        np.copyto(signatures, bin_minima, where=signatures == _EMPTY_HASH)
        minhashes[pending] = signatures
        has_empty_bins = signatures.max(axis=1) == _EMPTY_HASH
        if not has_empty_bins.all():
            shingles = shingles[np.repeat(has_empty_bins, sizes)]
            pending = pending[has_empty_bins]
            sizes = sizes[has_empty_bins]
    return minhashes.T


def _generate_subsequences(text: str, min_similarity: float) -> set[str]:
    """Return the subsequences ``text`` could share with a similar text, whichever is longer."""
    lengths = range(len(text), _TINY_TEXT_LENGTH + 1)
    common_sizes = {
        length - int((1 - min_similarity) * length + 1e-9) for length in lengths
    }
    return {
        "".join(chars) for size in common_sizes for chars in combinations(text, size)
    }


def _generate_bucket_keys(
    texts: pa.Array, lengths: np.ndarray, bands: range, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``texts`` and a matrix with one column of bucket keys per index.

    Texts of similar length are batched because they need about as many rounds to fill their bins.
    """
    for idx in np.flatnonzero(lengths <= _TINY_TEXT_LENGTH) if 0 in bands else ():
        subsequences = map(
            str.encode, _generate_subsequences(texts[idx].as_py(), min_similarity)
        )
        keys = np.fromiter(map(xxh3_64_intdigest, subsequences), np.uint64)
        yield np.array([idx]), keys[:, None]
    for min_length, max_length, shingle_bytes, band_size in _LENGTH_TIERS:
        indices = np.flatnonzero(
            (lengths > min_length * min_similarity) & (lengths <= max_length)
        )
        indices = indices[np.argsort(lengths[indices])]
        tier_texts = texts.take(indices)
        seeds = range(bands.start * band_size, bands.stop * band_size)
        minhash_func = (
            _compute_minhashes
            if max_length <= LONG_TEXT_LENGTH
            else _compute_binned_minhashes
        )
        for row_slice in slice_by_bytes(tier_texts, _BYTES_PER_BATCH):
            keys = np.array(bands, np.uint64)[:, None] << 32
            for part in np.split(
                minhash_func(Texts.of(tier_texts[row_slice]), shingle_bytes, seeds),
                band_size,
            ):
                keys = mix64(keys + part)
            yield indices[row_slice], keys


def _partition_entries(
    texts: DataFrame, bands: range, min_similarity: float, num_partitions: int
) -> DataFrame:
    """Return packed 8-byte ``entries`` with their ``base`` node ID, partitioned by bucket key."""

    def generate_entries(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, text_slice in iter_text_slices([batch], 1 << 22):
            nodes = rows["node"].to_numpy()
            lengths = pc.utf8_length(text_slice.arrow()).to_numpy()
            length_bins = (np.log2(lengths) * _LENGTH_BINS_PER_DOUBLING).astype(
                np.int64
            )
            low_bits = (length_bins << _NODE_BITS | nodes % (1 << _NODE_BITS)).view(
                np.uint64
            )
            for indices, keys in _generate_bucket_keys(
                text_slice.arrow(), lengths, bands, min_similarity
            ):
                entries = keys << (_GRADE_BITS + _NODE_BITS) | low_bits[indices]
                # Use a narrow integer type so that NumPy can radix sort in linear time.
                partition_ids = ((keys >> 32) * np.uint64(num_partitions) >> 32).astype(
                    np.min_scalar_type(num_partitions)
                )
                yield partition_ids.ravel(), entries.ravel()

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bases = batch["node"].to_numpy() >> _NODE_BITS << _NODE_BITS
            for base in np.unique(bases):
                base_batch = (
                    batch if (bases == base).all() else batch.filter(bases == base)
                )
                if not (chunks := list(generate_entries(base_batch))):
                    continue
                partition_ids, entries = map(np.concatenate, zip(*chunks))
                sizes = np.bincount(partition_ids)
                entries = entries.take(np.argsort(partition_ids, kind="stable"))
                nonempty_ids = np.flatnonzero(sizes)
                packed = Texts(
                    entries.tobytes(), 8 * sizes_to_offsets(sizes[nonempty_ids])
                )
                yield [
                    nonempty_ids,
                    np.full(len(nonempty_ids), base),
                    packed.arrow(pa.large_binary()),
                ]

    schema = "lot int, base bigint, entries binary"
    return map_batches(
        texts.select("node", "text"), pack_entries, schema
    ).repartitionById(num_partitions, "lot")


def _find_collision_candidates(entries: np.ndarray) -> np.ndarray:
    """Return indices of the few entries with duplicate upper 32 bits, plus some false positives."""
    high_bits = (entries >> 32).astype(np.uint32)
    sorted_bits = np.sort(high_bits)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[
        sorted_bits[1:][sorted_bits[1:] == sorted_bits[:-1]] >> (32 - _PREFILTER_BITS)
    ] = True
    return np.flatnonzero(prefilter[high_bits >> (32 - _PREFILTER_BITS)])


def _group_into_buckets(entries_df: DataFrame, min_similarity: float) -> DataFrame:
    """Group entries into buckets by key, splitting at length gaps too large for a similar pair.

    A bucket's ID is a hash of its members, so it is the same whichever band produced it.
    """
    max_bin_gap = 1 - log2(min_similarity) * _LENGTH_BINS_PER_DOUBLING

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = [
            (Texts.of(batch["entries"]), batch["base"].to_numpy().copy())
            for batch in batches
        ]
        if not chunks:
            return
        entries = np.concatenate([packed.data.view(np.uint64) for packed, _ in chunks])
        ends = np.cumsum(np.concatenate([packed.sizes // 8 for packed, _ in chunks]))
        bases = np.concatenate([base for _, base in chunks])
        del chunks
        indices = _find_collision_candidates(entries)
        entries = entries[indices]
        bases = bases[np.searchsorted(ends, indices, "right")]
        order = np.argsort(entries)
        binned_keys = entries[order] >> _NODE_BITS
        continues_bucket = (np.diff(binned_keys >> _GRADE_BITS) == 0) & (
            np.diff(binned_keys) <= max_bin_gap
        )
        continues_bucket = np.r_[False, continues_bucket, False]
        member_idx = np.flatnonzero(continues_bucket[:-1] | continues_bucket[1:])
        if not len(member_idx):
            return
        nodes = bases[order[member_idx]] | (
            entries[order[member_idx]] % (1 << _NODE_BITS)
        ).view(np.int64)
        starts = np.flatnonzero(~continues_bucket[member_idx])
        sizes = np.diff(starts, append=len(nodes))
        bucket_ids = np.add.reduceat(mix64(nodes.view(np.uint64)), starts).view(
            np.int64
        )
        leaders = np.minimum.reduceat(nodes, starts)
        bucket_ids, leaders, crowded = (
            np.repeat(values, sizes) for values in (bucket_ids, leaders, sizes > 2)
        )
        yield [
            column[nodes != leaders] for column in (bucket_ids, leaders, nodes, crowded)
        ]

    return map_batches(
        entries_df,
        group_partition,
        "bucket bigint, leader bigint, node bigint, crowded boolean",
    )
