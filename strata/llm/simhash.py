"""Near-duplicate detection by clustering SimHash fingerprints on Hamming distance."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad
from xxhash import xxh64_intdigest

from strata.llm.batches import Columns, map_texts
from strata.llm.hamming import compute_majority_bits
from strata.llm.rows import pack_rows, row_key
from strata.llm.texts import Texts, sizes_to_offsets
from strata.llm.vantage import find_neighbor_edges
from strata.operators.components import connected_components
from strata.operators.joins import lookup_join
from strata.storage.scratch import materialize, workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and the group's ``component_id`` for each row.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's
    shingles, after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle,
    and null and empty texts have fingerprint zero. Documents are linked if the Hamming distance
    between their fingerprints is at most ``max_distance``. Each connected component is a group.

    A group's id is its smallest ``doc_id``, and is null only if all of its ids are null. Grouping
    depends only on the text, regardless of whether rows share an id.

    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = _compute_fingerprints(docs, col("doc_id"), shingle_words)
    members = _cluster_fingerprints(fingerprints_df, max_distance)
    component_ids = members.groupBy("component").agg(F.min("key").alias("component_id"))
    groups = materialize(
        lookup_join(members.drop("key"), component_ids, "component").drop("component")
    )
    return lookup_join(fingerprints_df, groups, "fingerprint").select(
        col("key").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Null ids sort last, ties are broken by row hash, and identical rows are deduplicated. Null and
    empty texts form one group.
    """
    members = _cluster_fingerprints(
        _compute_fingerprints(docs, row_key(docs), shingle_words), max_distance
    )
    min_keys = members.groupBy("component").agg(F.min("key").alias("key"))
    return (
        pack_rows(docs)
        .dropDuplicates(["key"])
        .join(min_keys.select("key"), "key")
        .select("row.*")
    )


def fingerprints(texts: Texts, shingle_words: int) -> Columns:
    words = texts.lower().split()
    joined_words = np.insert(words.data, words.offsets[1:], ord(" ")).tobytes()
    word_offsets = words.offsets + np.arange(len(words) + 1)

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    bounds = sizes_to_offsets(counts)
    first_word = np.arange(bounds[-1]) + np.repeat(
        words.bounds[:-1] - bounds[:-1], counts
    )
    spans = zip(
        word_offsets[first_word].tolist(),
        (word_offsets[first_word + np.repeat(widths, counts)] - 1).tolist(),
    )
    hashes = (
        xxh64_intdigest(joined_words[start:end], _HASH_SEED) for start, end in spans
    )
    return [
        compute_majority_bits(np.fromiter(hashes, np.uint64, len(first_word)), bounds)
    ]


def _compute_fingerprints(
    docs: DataFrame, key: Column, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    keyed = docs.select(key.alias("key"), "text")
    return materialize(
        map_texts(keyed, fingerprint_fn, "fingerprint bigint", keep=["key"])
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and its ``component``.

    Fingerprints are deduplicated before the neighbor search.
    """
    with workspace(fingerprints_df.sparkSession) as scratch:
        distinct_df = scratch.materialize(
            fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        labels = connected_components(find_neighbor_edges(distinct_df, max_distance))
        members = distinct_df.join(
            labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        return materialize(
            members.withColumn("component", coalesce("component", "fingerprint"))
        )
