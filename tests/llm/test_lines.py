"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.buckets import find_lsh_buckets
from strata.llm.edits import are_similar, edit_distance
from strata.llm.letters import CharClassBatch
from strata.llm.lines import (
    LineMatchConfig,
    drop_duplicate_lines,
    find_duplicate_lines,
    normalize_lines,
)
from strata.llm.linking import build_comparison_tiles, linked, build_candidate_nodes
from strata.llm.screening import (
    SimilarityPrefilter,
    circles_of,
    build_cross_group_tiles,
    build_leader_tiles,
    build_text_signatures,
    screened,
)
from strata.session import create_local_dataframe, get_shuffle_partitions
from strata.storage.scratch import materialize, workspace
from tests.compare import rows, values
from tests.costs import measure_execution
from tests.llm.corpus import (
    make_text_batch,
    make_documents,
    find_connected_components,
    collect_ids_and_texts,
    generate_prose,
)


@cache
def similarity(a: str, b: str) -> float:
    return 1 - edit_distance(a, b) / max(len(a), len(b))


@settings(database=None, deadline=None)
@given(st.text("abé", max_size=70), st.text("abé", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for i, char_b in enumerate(b):
            row.append(
                min(prev_row[i] + (char_a != char_b), prev_row[i + 1] + 1, row[i] + 1)
            )
    assert edit_distance(a, b) == row[-1]


def test_very_long_lines_are_compared_without_truncation():
    text = generate_prose(1, 150_000)
    assert are_similar(
        f"first {text} last", f"other {text[:9000]}{text[9100:]} end", 0.99
    )
    assert not are_similar(text[:4000], text[:3000] + "#" * 1000, 0.8)


def test_keeps_first_occurrence_of_duplicate_lines(spark):
    notice = "Copyright 2023 by the Example Company. All rights reserved."
    story = generate_prose(1, 200)
    texts = [
        f"{notice}\n{story}\n\n---\n1 2 3\n{notice}",
        f"{notice.upper().replace('2023', '2024')}!\n\n---\n4 5 6\n{story} x",
        notice,
    ]
    assert rows(find_duplicate_lines(make_documents(spark, texts))) == [
        (0, 6, [5], f"{notice}\n{story}\n\n---\n1 2 3"),
        (1, 5, [0, 4], "\n---\n4 5 6"),
        (2, 1, [0], ""),
    ]


@pytest.mark.parametrize("min_similarity", [0.8, 0.992])
def test_keeps_one_line_per_connected_component(spark, no_broadcast, min_similarity):
    """At the higher threshold many candidate pairs fail, so lines must connect via other edges."""
    rng = random.Random(0)
    lines = [generate_prose(seed, 80) for seed in range(10)]
    while len(lines) < 240:
        line, pos = rng.choice(lines), rng.randrange(300)
        lines.append(line[:pos] + "q" * rng.choice([0, 1, 2, 5]) + line[pos:])
    rng.shuffle(lines)
    normalized = normalize_lines(make_text_batch(*lines)).strings()
    edges = [
        (a, b)
        for a in range(240)
        for b in range(a)
        if similarity(normalized[a], normalized[b]) >= min_similarity
    ]
    representatives = set(find_connected_components(range(240), edges).values())

    docs = make_documents(
        spark, ["\n".join(lines[pos : pos + 8]) for pos in range(0, 240, 8)]
    )
    result = find_duplicate_lines(
        docs, LineMatchConfig(min_similarity=min_similarity)
    ).collect()
    removed = {8 * row.doc_id + line for row in result for line in row.removed}
    assert removed == set(range(240)) - representatives
    assert 10 <= len(representatives) < len(set(normalized)) - 50


def test_edited_lines_are_deduplicated_by_edit_similarity_only(spark):
    # Synthetic lines with word replacements and typos.
    rng, lines = random.Random(1), []
    for seed, n_words in enumerate([6, 10, 15, 25, 40, 80] * 10):
        words = generate_prose(seed, n_words).split()
        lines.append(" ".join(words))
        for pos in rng.sample(range(n_words), rng.randint(1, n_words // 5)):
            words[pos] = generate_prose(rng.randrange(10**6), rng.choice([0, 1, 1, 2]))
        lines.append(" ".join(words))
    for length in range(3, 50):
        line = "".join(rng.choices("abcdeéfghiñoprstü語", k=length))
        pos = rng.randrange(length)
        lines += [line, line[:pos] + rng.choice(["", "x", "xy"]) + line[pos + 1 :]]
    normalized = normalize_lines(make_text_batch(*lines)).strings()
    line_ids = range(len(lines))
    edges = [
        (a, b)
        for a in line_ids
        for b in range(a)
        if similarity(normalized[a], normalized[b]) >= 0.8
    ]
    duplicate_ids = set(line_ids) - set(
        find_connected_components(line_ids, edges).values()
    )

    result = find_duplicate_lines(make_documents(spark, lines)).collect()
    assert {row.doc_id for row in result if row.removed} == duplicate_ids
    assert 80 < len(duplicate_ids) < len(lines) // 2


def test_deduplicates_edge_case_rows_and_preserves_schema(odd):
    result = drop_duplicate_lines(odd)
    before = Counter(collect_ids_and_texts(odd))
    after = Counter(collect_ids_and_texts(result))
    assert result.dtypes == odd.dtypes
    assert sorted(doc_id for doc_id, _ in (before - after).elements()) == [5, 13, 50]
    assert sorted(after - before) == [(5, "\n\nline\r\n\n"), (13, "")]


def test_keeps_lines_below_min_bytes_and_handles_empty_input(spark, nothing):
    docs = make_documents(spark, ["Yes.\nYes.", None])
    result = find_duplicate_lines(docs, LineMatchConfig(min_bytes=4))
    assert rows(result) == [(0, 2, [], "Yes.\nYes."), (1, 0, [], None)]
    assert drop_duplicate_lines(nothing).isEmpty()


def test_bucket_shuffles_one_row_per_member_not_per_pair(spark):
    members = spark.range(500).selectExpr("7L bucket", "id AS `group`", "id node")
    assert build_cross_group_tiles(members).count() == 500


def test_large_bucket_tiles_are_bounded_and_cover_all_pairs(spark):
    group_expr = "if(id < 40, 0, id % 7 + 1) AS `group`"
    members = spark.range(60).selectExpr(
        "7L bucket", "0L leader", group_expr, "id node", "'ab' text"
    )
    signatures = build_text_signatures(members.select("node", "text"), 0.8)
    cross_group_pairs = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if b >= 40 and (a < 40 or (b - a) % 7)
    ]
    for tiles, pairs in (
        (build_cross_group_tiles(members, side=8), cross_group_pairs),
        (
            build_leader_tiles(members.filter("node > 0"), side=8),
            [(0, b) for b in range(1, 60)],
        ),
    ):
        assert max(values(tiles.groupBy("tile").count(), "count")) < 30
        assert rows(screened(tiles, signatures, 0.8, tasks=2).distinct()) == pairs


def test_prefilter_keeps_all_similar_short_lines_with_few_false_positives(spark):
    # Synthetic lines with typos.
    rng, lines = random.Random(2), []
    for length in range(1, 103, 2):
        line, padding = "".join(rng.choices("abcdeéfghiñoprstü語", k=length)), "x" * (
            length // 4
        )
        edited = "".join("y" if i % 5 == 4 else char for i, char in enumerate(line))
        lines += [line, padding + line, line + padding, edited]
    texts = create_local_dataframe(spark, enumerate(lines), "node bigint, text string")
    tiles = texts.selectExpr("0L tile", "node AS `group`", "node")
    candidate_pairs = set(
        rows(screened(tiles, build_text_signatures(texts, 0.8), 0.8, tasks=2))
    )
    pairs = combinations(range(len(lines)), 2)
    similar_pairs = {(a, b) for a, b in pairs if similarity(lines[a], lines[b]) >= 0.8}
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 2 * len(similar_pairs)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("abé", max_size=size) for size in (40, 9, 9)]), min_size=1
    )
)
def test_distance_bounds_agree_with_exact_similarity(segments):
    a, b = (
        "x" + "".join(segment[0] + segment[side] for segment in segments)
        for side in (1, 2)
    )
    assert are_similar(a, b, similarity(a, b))
    assert not are_similar(a, b, similarity(a, b) + 1e-6)


def test_clear_matches_and_mismatches_skip_full_edit_distance(monkeypatch):
    monkeypatch.delattr("strata.llm.edits.edit_distance")
    line = generate_prose(1, 80)
    assert are_similar(line, f"new {line[:200]} word {line[205:]}", 0.8)
    assert not are_similar(line, generate_prose(2, 160)[: len(line)], 0.8)


def test_localized_typos_skip_full_line_comparison(monkeypatch):
    # Synthetic line with typos.
    monkeypatch.delattr("strata.llm.edits._common_letters")
    line = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    edited = "".join("#" if i in range(100, 220, 6) else c for i, c in enumerate(line))
    assert are_similar(line, edited, 0.8)


def test_long_lines_differing_by_20_percent_share_an_lsh_bucket(spark):
    # Synthetic lines, each paired with a copy that changes 8 of every 40 characters.
    rng, lines = random.Random(3), []
    for length in [160, 400, 2000] * 100:
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        lines += [
            line,
            "".join(c.upper() if i % 40 < 8 else c for i, c in enumerate(line)),
        ]
    texts = create_local_dataframe(
        spark, enumerate([*lines, "a" * 5000]), "node bigint, text string"
    )
    with workspace(spark) as scratch:
        candidate_pairs = rows(
            find_lsh_buckets(texts, 0.8, scratch).select("leader", "node").distinct()
        )
    assert candidate_pairs == [(node, node + 1) for node in range(0, 600, 2)]


def test_line_batch_shuffles_one_row_of_packed_keys_per_task_per_pass(spark):
    texts = spark.range(500, numPartitions=1).selectExpr(
        "id node", "sha2(string(id), 256) text"
    )
    with workspace(spark) as scratch:
        metrics = measure_execution(
            spark, lambda: find_lsh_buckets(texts, 0.8, scratch)
        )
    assert metrics.shuffled_rows < 5 * get_shuffle_partitions(spark)


def make_texts_with_shared_passage(count: int, padding_lengths: range) -> list[str]:
    # Each text is the same synthetic passage with a random prefix and suffix.
    rng = random.Random(4)

    def generate_letters(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    passage = generate_letters(150)
    return [
        passage.join(map(generate_letters, rng.choices(padding_lengths, k=2)))
        for _ in range(count)
    ]


def test_lines_with_shared_passage_avoid_all_pairs_shuffle(spark):
    docs = make_documents(spark, make_texts_with_shared_passage(1500, range(35, 45)))
    result = []
    metrics = measure_execution(
        spark, lambda: result.extend(find_duplicate_lines(docs).collect())
    )
    assert [row.removed for row in result] == [[]] * 1500
    assert metrics.shuffled_rows < 1500 * 1499 / 2


@pytest.mark.parametrize("side", [16, 1024])
def test_sparse_edges_yield_same_components_as_all_similar_bucket_pairs(spark, side):
    lines = make_texts_with_shared_passage(150, range(45))
    nodes = range(150)
    texts = create_local_dataframe(spark, enumerate(lines), "node bigint, text string")
    bucket_expr = "explode(array(node % 3, 3 + node div 50)) bucket"
    members = texts.selectExpr(bucket_expr, "node `group`", "node")
    signatures = build_text_signatures(texts, 0.8)
    clusters = materialize(
        circles_of(build_cross_group_tiles(members, side), signatures, 0.8, tasks=2)
    )
    candidates = materialize(build_candidate_nodes(clusters, signatures, texts))
    edges = rows(
        linked(build_comparison_tiles(candidates, side), candidates, 0.8, tasks=2)
    )

    pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if a % 3 == b % 3 or a // 50 == b // 50
    ]
    all_edges = [(a, b) for a, b in pairs if similarity(lines[a], lines[b]) >= 0.8]
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, all_edges
    )
    assert (
        1
        < len(set(find_connected_components(nodes, all_edges).values()))
        < len(edges)
        < len(all_edges) / 2
    )


def test_line_is_not_shuffled_once_per_candidate_cluster(spark, no_broadcast):
    texts = spark.range(200).selectExpr("id node", "'ab' text")
    clusters = texts.selectExpr(
        "explode(sequence(1L, 99L)) circle", "node `group`", "node"
    )
    clusters = clusters.selectExpr("*", "circle % 9 smallest").filter(
        "node >= smallest"
    )
    candidates = materialize(
        build_candidate_nodes(clusters, build_text_signatures(texts, 0.8), texts)
    )
    tiles = []
    metrics = measure_execution(
        spark, lambda: tiles.extend(build_comparison_tiles(candidates).collect())
    )
    assert sorted(row.node for row in tiles) == list(range(200))
    assert metrics.shuffled_rows < 5 * 200


def test_chunks_of_large_group_are_compared_only_with_other_groups(spark):
    texts = spark.range(401).selectExpr("id node", "'ab' text")
    clusters = texts.selectExpr(
        "7L circle", "0L smallest", "node div 400 `group`", "node"
    )
    candidates = materialize(
        build_candidate_nodes(clusters, build_text_signatures(texts, 0.8), texts)
    )
    tiles = build_comparison_tiles(candidates, side=16)
    assert tiles.count() < 450
    assert {max(edge) for edge in rows(linked(tiles, candidates, 0.8, tasks=2))} == {
        400
    }


def test_bucket_split_across_tiles_forms_one_candidate_cluster(spark):
    members = spark.range(300).selectExpr(
        "7L bucket", "id `group`", "id node", "'ab' text"
    )
    signatures = build_text_signatures(members.select("node", "text"), 0.8)
    clusters = circles_of(
        build_cross_group_tiles(members, side=16), signatures, 0.8, tasks=2
    )
    assert clusters.distinct().count() == 300


def test_overlapping_clusters_preserve_edges_across_tiles(spark):
    texts = spark.range(30).selectExpr("id node", "'ab' text")
    chain = [(i, i, node, node) for i in range(29) for node in (i, i + 1)]
    schema = "circle bigint, smallest bigint, `group` bigint, node bigint"
    clusters = create_local_dataframe(spark, chain, schema)
    candidates = materialize(
        build_candidate_nodes(clusters, build_text_signatures(texts, 0.8), texts)
    )
    edges = rows(linked(build_comparison_tiles(candidates), candidates, 0.8, tasks=2))
    assert sorted(map(sorted, edges)) == [[i, i + 1] for i in range(29)]


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 0.95, 1])
def test_batched_similarity_check_matches_per_pair_results(monkeypatch, min_similarity):
    # Synthetic lines with random edits.
    monkeypatch.setattr("strata.llm.letters._MIN_PAIRS", 1)
    rng, lines = random.Random(5), []
    for length in [1, 5, 63, 64, 65, 128, 200, 450] * 60:
        line = edited = "".join(rng.choices("abcé語", k=length))
        for _ in range(rng.randrange(length // 8 + 2)):
            pos, size = rng.choice([0, rng.randrange(length), length]), rng.randint(
                1, 9
            )
            n_inserted, n_deleted = rng.choice([(size, 0), (0, size), (size, size)])
            edited = edited[:pos] + "d" * n_inserted + edited[pos + n_deleted :]
        lines += [line, edited or "d"]
    a = np.arange(0, len(lines), 2)
    expected = [are_similar(lines[pos], lines[pos + 1], min_similarity) for pos in a]
    assert (
        CharClassBatch(make_text_batch(*lines))
        .may_be_similar(a, a + 1, min_similarity)
        .tolist()
        == expected
    )
    assert len(set(expected)) == 2


def test_prefilter_handles_short_lines_in_sliced_batch():
    texts = ["other", "lines", "hello", "hallo", "stuck"]
    signatures = pa.record_batch(
        {"length": [5] * 5, "sketch": [b""] * 5, "text": texts}
    )
    a, b = SimilarityPrefilter(signatures[2:], 0.8).likely(
        np.array([0, 0, 1]), np.array([1, 2, 2])
    )
    assert list(zip(a, b)) == [(0, 1)]


def test_unrelated_long_lines_skip_full_edit_distance(monkeypatch):
    monkeypatch.delattr("strata.llm.edits.edit_distance")
    line = generate_prose(1, 5000)[:9000]
    unrelated = generate_prose(2, 5000)[:9000]
    assert not are_similar(line, unrelated, 0.8)
    assert not are_similar(f"a{line}", f"b{line[:3000]}{unrelated[3000:]}", 0.8)


@pytest.mark.parametrize("seed", range(6))
def test_distance_bounds_agree_with_exact_similarity_on_long_lines(seed):
    # Synthetic line and a copy with an inserted prefix and typos.
    rng = random.Random(seed)
    line = "".join(rng.choices("abcdeé語😀", k=5000))
    shift = rng.randrange(400)
    edited = "#" * shift + "".join("#" if i % 7 == 3 else c for i, c in enumerate(line))
    n_edits = edited.count("#")
    for a, b in (line, edited), (edited, line):
        assert edit_distance(a, b) == n_edits
        assert are_similar(a, b, 1 - n_edits / len(edited))
        assert not are_similar(a, b, 1 - (n_edits - 1) / len(edited))


def test_buckets_with_more_than_two_members_are_flagged_without_counting(spark):
    nodes = [0, 65_535, 65_536, 1 << 33, (1 << 33) + 1, 1 << 40]
    lines = [generate_prose(1, 60)] * 3 + [generate_prose(2, 60)] * 2 + ["short"]
    texts = create_local_dataframe(
        spark, zip(nodes, lines), "node bigint, text string"
    ).coalesce(1)
    with workspace(spark) as scratch:
        members = rows(find_lsh_buckets(texts, 0.8, scratch, rows=6).drop("bucket"))
    assert members == [
        (0, 65_535, True),
        (0, 65_536, True),
        (1 << 33, (1 << 33) + 1, False),
    ]


def test_deduplicates_when_all_lines_are_too_short_for_lsh_bands(spark):
    result = find_duplicate_lines(make_documents(spark, ["Hello\nHome", "Hallo\nBack"]))
    assert rows(result) == [(0, 2, [], "Hello\nHome"), (1, 2, [0], "Back")]
