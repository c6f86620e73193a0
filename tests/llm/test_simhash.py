"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs search."""

from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from strata.llm.pigeonhole import find_cross_group_pairs, find_spanning_pairs
from strata.llm.simhash import drop_near_duplicates, near_duplicate_groups
from strata.llm.vantage import find_neighbor_edges
from strata.session import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import (
    make_documents,
    find_connected_components,
    collect_ids_and_texts,
    lower_ascii,
    generate_prose,
    split_words,
)


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(values, max_distance):
    bits = np.array([value % 2**64 for value in values], np.uint64)
    is_close = np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    return {(values[a], values[b]) for a, b in np.argwhere(is_close)}


@pytest.fixture(scope="module")
def fingerprints():
    """Return random fingerprints, neighbors at each small Hamming distance and a dense cluster."""
    rng = np.random.default_rng(0)

    def flip_bits(value, n_bits, n_flips):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(n_bits, n_flips, replace=False)
        )

    base_values = rng.integers(0, 2**64, 900, np.uint64).tolist()
    values = [
        *base_values,
        *(flip_bits(value, 64, n % 8) for n, value in enumerate(base_values)),
    ]
    values += [flip_bits(base_values[0], 24, n % 9) for n in range(700)]
    return sorted(set(np.array(values, np.uint64).view(np.int64).tolist()))


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_overlapping_shards_preserve_connected_components(
    spark, fingerprints, max_distance
):
    df = create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint")
    edges = find_neighbor_edges(df, max_distance, shard_sizes=(200, 200)).collect()
    expected = brute_force_close_pairs(fingerprints, max_distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


@pytest.mark.parametrize(("max_distance", "task_size"), [(3, 300), (5, 10_000)])
def test_pigeonhole_blocking_matches_brute_force(
    spark, fingerprints, max_distance, task_size
):
    records = [(value, value % 3) for value in fingerprints]
    df = create_local_dataframe(spark, records, "fingerprint bigint, group bigint")
    expected = brute_force_close_pairs(fingerprints, max_distance)
    spanning_pairs = set(rows(find_spanning_pairs(df, max_distance, task_size)))
    assert spanning_pairs < expected
    assert find_connected_components(
        fingerprints, spanning_pairs
    ) == find_connected_components(fingerprints, expected)
    cross_group_pairs = rows(find_cross_group_pairs(df, max_distance, task_size))
    assert cross_group_pairs == sorted((a, b) for a, b in expected if a % 3 != b % 3)


def test_near_duplicates_are_grouped_transitively(spark, either_join):
    words = generate_prose(1, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 300]) for start in range(0, 100, 2)
    ]
    texts = [
        *sliding_windows,
        *[generate_prose(2, 50)] * 30,
        *(generate_prose(seed, 50) for seed in range(3, 20)),
    ]
    simhashes = [reference_simhash(text) for text in texts]
    components = find_connected_components(
        simhashes, brute_force_close_pairs(simhashes, 3)
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in reversed(list(enumerate(simhashes)))
    }
    assert len(set(simhashes)) > len(min_doc_ids) > 18
    assert rows(near_duplicate_groups(make_documents(spark, texts))) == [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in enumerate(simhashes)
    ]


def test_edge_case_rows_are_grouped_by_text(odd):
    result = near_duplicate_groups(odd).collect()
    expected = Counter(
        (doc_id, f"{reference_simhash(text):016x}")
        for doc_id, text in collect_ids_and_texts(odd)
    )
    assert Counter((row.doc_id, row.fingerprint) for row in result) == expected
    merged = {
        row.doc_id: row.component_id for row in result if row.doc_id != row.component_id
    }
    assert merged == {1: 0, 2: 0, 13: 12}

    deduped_df = drop_near_duplicates(odd)
    removed = Counter(collect_ids_and_texts(odd)) - Counter(
        collect_ids_and_texts(deduped_df)
    )
    assert deduped_df.dtypes == odd.dtypes
    assert sorted(doc_id for doc_id, _ in removed.elements()) == [1, 2, 13, 50]


def test_empty_table_has_no_groups(nothing):
    assert (
        near_duplicate_groups(nothing).isEmpty()
        and drop_near_duplicates(nothing).isEmpty()
    )
