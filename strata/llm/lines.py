"""Remove exact and near-duplicate lines across a corpus.

Lines are compared in normalized form: lowercased, stripped of ASCII whitespace and punctuation, and
with digits replaced by 0 if they make up at most a fifth of the line. Two lines share an edge if
their edit similarity meets the threshold. The first line of each connected component is kept.

Identical forms always match. Distinct forms are compared if they share an LSH bucket (see
``buckets``).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from strata.functions.columns import evaluate_once
from strata.llm.batches import Columns, map_batches, iter_text_slices
from strata.llm.buckets import find_lsh_buckets
from strata.llm.edits import are_similar
from strata.llm.linking import build_comparison_tiles, linked, build_candidate_nodes
from strata.llm.rows import pack_rows, row_key
from strata.llm.screening import (
    circles_of,
    build_cross_group_tiles,
    build_leader_tiles,
    build_text_signatures,
    screened,
)
from strata.llm.texts import Texts, sizes_to_offsets, sum_segments
from strata.operators.components import connected_components
from strata.operators.joins import bloom_prefilter
from strata.plans.metrics import MetricsObserver
from strata.session import get_shuffle_partitions, tuned
from strata.storage.scratch import Workspace, materialize, workspace

_IGNORED_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IS_KEPT_BYTE = bytes(byte not in _IGNORED_BYTES for byte in range(256))
_LINES_PER_BATCH = 1 << 16
_SIGNATURES_PER_TASK = 500_000

# Signatures and texts shuffled in one batch, per distinct line in the corpus. Small corpora are
# sized as if they had _SMALL_INPUT_LINES lines.
_OUTLINES_PER_TURN, _TEXTS_PER_TURN = 2, 1 / 4
_SMALL_INPUT_LINES = 400_000

# Results are materialized, so Spark can delete a query's shuffle files as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True, kw_only=True)
class LineMatchConfig:
    """Line matching thresholds. Lines under ``min_bytes`` after normalization are never removed."""

    min_similarity: float = 0.8
    min_bytes: int = 1

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")


def find_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``removed`` lines and remaining ``text``.

    Lines are split on line feeds and numbered from 0. The first line of each duplicate group is
    kept, ordered by ``doc_id`` (nulls last), then row hash, then line number. Blank and
    punctuation-only lines are always kept. A null text stays null and has no lines; a text may end
    up empty. Rows that are identical in every column are deduplicated to one document.

    Lines are compared without truncation, and other columns are only used to distinguish rows.
    Empty input gives an empty result.
    """
    return _deduplicate_lines(docs, config).select(
        "row.doc_id", "n_lines", "removed", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text``, preserving all columns."""
    row = col("row").withField("text", col("text")).alias("row")
    return _deduplicate_lines(docs, config).select(row).select("row.*")


def normalize_lines(lines: Texts) -> Texts:
    lines = Texts.of(pc.utf8_lower(lines.arrow()))
    sizes = sum_segments(
        np.frombuffer(lines.raw.translate(_IS_KEPT_BYTE), bool), lines.offsets
    )
    data = np.frombuffer(bytearray(lines.raw.translate(None, _IGNORED_BYTES)), np.uint8)
    digit_positions = np.flatnonzero(data - np.uint8(ord("0")) < 10)
    digit_counts = np.diff(np.searchsorted(digit_positions, sizes_to_offsets(sizes)))
    data[digit_positions[np.repeat(5 * digit_counts <= sizes, digit_counts)]] = ord("0")
    return Texts(data.tobytes(), sizes_to_offsets(sizes))


def _deduplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    with workspace(docs.sparkSession) as scratch, tuned(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        retained = materialize(_find_retained_lines(docs, config, scratch))

    def concat_retained(lines: Column) -> Column:
        return array_join(F.transform("kept", lambda i: lines[i]), "\n")

    text = col("row.text")
    n_lines = col("n_lines")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    is_unchanged = F.size("kept") >= n_lines
    removed = array_except(sequence(lit(0), n_lines - 1), "kept")
    return (
        pack_rows(docs)
        .dropDuplicates(["key"])
        .join(retained, "key", "left")
        .withColumn("kept", coalesce("kept", array()))
        .withColumn("n_lines", coalesce(n_newlines + 1, lit(0)))
        .select(
            "row",
            n_lines.cast("bigint").alias("n_lines"),
            when(is_unchanged, array()).otherwise(removed).alias("removed"),
            when(is_unchanged, text)
            .otherwise(evaluate_once(split(text, "\n"), concat_retained))
            .alias("text"),
        )
    )


def _find_retained_lines(
    docs: DataFrame, config: LineMatchConfig, scratch: Workspace
) -> DataFrame:
    """Return the ``key`` and ``kept`` line numbers of each document that retains any line."""
    exempt_key = when(isnull("text"), col("place")).alias("spared")
    lines = _explode_normalized_lines(docs, config.min_bytes)
    distinct = (
        lines.groupBy("text", exempt_key)
        .agg(F.min("place").alias("place"))
        .drop("spared")
    )
    observer = MetricsObserver(
        distinct.withColumn("node", monotonically_increasing_id()), n=count("text")
    )
    distinct = scratch.materialize(observer.frame)
    forms = distinct.filter("text IS NOT NULL").select("node", "text")
    components = _cluster_similar_lines(
        forms, observer.get("n"), config.min_similarity, scratch
    )
    labelled = distinct.join(components, "node", "left")
    clustered = labelled.filter("component IS NOT NULL")
    singletons = labelled.filter("component IS NULL")
    first_occurrences = clustered.groupBy("component").agg(
        F.min("place").alias("place")
    )
    retained = singletons.select("place.*").union(first_occurrences.select("place.*"))
    return retained.groupBy("key").agg(sort_array(collect_list("line")).alias("kept"))


def _explode_normalized_lines(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each line's position (``place``) and normalized ``text`` (null if too short)."""

    def explode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches, 1 << 18):
            lines = pc.split_pattern(texts.arrow(), "\n")
            doc_indices = lines.value_parent_indices().to_numpy()
            line_numbers = (
                np.arange(len(doc_indices)) - lines.offsets.to_numpy()[doc_indices]
            )
            for start in range(0, len(doc_indices), _LINES_PER_BATCH):
                chunk = slice(start, start + _LINES_PER_BATCH)
                forms = normalize_lines(Texts.of(lines.values[chunk]))
                eligible = pc.if_else(
                    forms.sizes >= max(min_bytes, 1), forms.arrow(), None
                )
                yield [
                    *batch["key"].take(doc_indices[chunk]).flatten(),
                    line_numbers[chunk],
                    eligible,
                ]

    schema = "id bigint, content bigint, line int, text string"
    position = struct(struct("id", "content").alias("key"), "line").alias("place")
    return map_batches(
        docs.select(row_key(docs), "text"), explode_partition, schema
    ).select(position, "text")


def _assign_groups(forms: DataFrame, labels: DataFrame) -> DataFrame:
    joined = forms.join(labels, "node", "left")
    return joined.withColumn("group", coalesce("component", "node")).drop("component")


def _cluster_similar_lines(
    forms: DataFrame, n_forms: int, min_similarity: float, scratch: Workspace
) -> DataFrame:
    """Find connected components of similar lines without verifying every pair in a cluster.

    The first pass compares each form with its bucket leaders, which connects most of a cluster. The
    second compares the remaining pairs in each bucket that are still in different groups. Their
    number can be quadratic in the bucket size, so they are generated and verified within tasks.
    """
    members = find_lsh_buckets(forms, min_similarity, scratch, n_forms)
    nodes = members.select(explode(array("leader", "node")).alias("node"))
    signatures = scratch.materialize(
        build_text_signatures(bloom_prefilter(forms, nodes, "node"), min_similarity)
    )
    size = max(n_forms, _SMALL_INPUT_LINES)
    signature_batch_size = size * _OUTLINES_PER_TURN
    text_batch_size = size * _TEXTS_PER_TURN
    n_partitions = max(
        get_shuffle_partitions(forms.sparkSession),
        ceil(signature_batch_size / _SIGNATURES_PER_TASK),
    )

    def process_tiles(
        transform: Callable, tiles: DataFrame, attributes: DataFrame, batch_size: float
    ) -> DataFrame:
        def process_batch(batch_df: DataFrame) -> DataFrame:
            return transform(batch_df, attributes, min_similarity, n_partitions)

        return _apply_in_batches(process_batch, tiles, ["tile"], batch_size, scratch)

    candidates = process_tiles(
        screened, build_leader_tiles(members), signatures, signature_batch_size
    )
    with workspace(forms.sparkSession) as inner_scratch:
        candidate_forms = inner_scratch.materialize(
            _prefilter_by_pairs(forms, candidates)
        )
        verify = partial(
            _verify_candidates, forms=candidate_forms, min_similarity=min_similarity
        )
        edges = _apply_in_batches(
            verify, candidates.distinct(), ["a", "b"], text_batch_size / 2, scratch
        )

    large_bucket_members = members.filter("crowded").select("bucket", "node")
    grouped = scratch.materialize(
        _assign_groups(large_bucket_members, connected_components(edges))
    )
    candidate_sets = process_tiles(
        circles_of, build_cross_group_tiles(grouped), signatures, signature_batch_size
    )
    candidate_nodes = scratch.materialize(
        build_candidate_nodes(candidate_sets, signatures, forms)
    )
    extra_edges = process_tiles(
        linked,
        build_comparison_tiles(candidate_nodes),
        candidate_nodes,
        text_batch_size,
    )
    return connected_components(edges.union(extra_edges))


def _apply_in_batches(
    transform: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    keys: list[str],
    batch_size: float,
    scratch: Workspace,
) -> DataFrame:
    """Apply ``transform`` in batches of about ``batch_size`` rows to keep its shuffles small."""
    with workspace(df.sparkSession) as inner_scratch:
        df = inner_scratch.materialize(df)
        n_batches = max(1, ceil(df.count() / batch_size))
        batch_id = pmod(xxhash64(*keys), lit(n_batches))
        results = [
            scratch.materialize(transform(df.filter(batch_id == i)))
            for i in range(n_batches)
        ]
    return reduce(DataFrame.union, results)


def _prefilter_by_pairs(forms: DataFrame, pairs: DataFrame) -> DataFrame:
    """Bloom-filter ``forms`` to the nodes (``a``, ``b``) in ``pairs``. May keep false positives."""
    return bloom_prefilter(
        forms, pairs.select(explode(array("a", "b")).alias("node")), "node"
    )


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join node attributes to both sides of each pair, prefixed with ``a_`` and ``b_``."""
    for side in "a", "b":
        columns = [
            side if name == "node" else f"{side}_{name}" for name in nodes.columns
        ]
        pairs = pairs.join(nodes.toDF(*columns), side)
    return pairs


def _verify_candidates(
    candidates: DataFrame, forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) whose texts meet ``min_similarity``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = zip(batch["a_text"].to_pylist(), batch["b_text"].to_pylist())
            is_similar = pa.array(
                [are_similar(a, b, min_similarity) for a, b in texts], pa.bool_()
            )
            yield [batch["a"].filter(is_similar), batch["b"].filter(is_similar)]

    joined = _join_pair_attributes(candidates, _prefilter_by_pairs(forms, candidates))
    repartitioned = joined.repartition(
        get_shuffle_partitions(forms.sparkSession), "a", "b"
    )
    return map_batches(repartitioned, verify_partition, "a bigint, b bigint")
