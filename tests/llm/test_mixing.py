"""Test source mixing with weighted targets and exact word budgets."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.mixing import (
    fit_budget,
    mix_documents,
    plan_mix,
    assign_round_robin_weights,
)
from tests.compare import rows
from tests.llm.corpus import (
    make_documents,
    collect_ids_and_texts,
    generate_prose,
    split_words,
)


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), max_size=5),
    st.integers(0, 300),
)
def test_fit_budget_matches_brute_force_optimum(counts_by_size, budget):
    sizes = np.array(sorted(counts_by_size), np.int64)
    counts = np.array([counts_by_size[size] for size in sizes], np.int64)
    selected_counts = fit_budget(sizes, counts, budget)
    totals = [
        sizes @ np.array(choice, int) for choice in product(*map(range, counts + 1))
    ]
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(sizes @ selected_counts - budget) == min(
        abs(total - budget) for total in totals
    )


def test_trillion_word_budget_is_met_exactly_and_sampled_evenly_across_lengths():
    sizes = np.arange(1, 3000)
    counts = np.full(2999, 10**6)
    selected_counts = fit_budget(sizes, counts, budget := 1_349_550_000_007)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.07)


def test_source_shortfall_is_redistributed_to_other_sources(spark, either_join):
    docs = make_documents(
        spark, [generate_prose(n, (2, 10, 10)[n % 3]) for n in range(30)]
    )
    plan = plan_mix(docs, {"web": 5, "books": 2, None: 1}, share=1.5, max_copies=2)
    totals = plan.groupBy("source", "source_size", F.round("target", 2)).sum("taken")
    assert rows(totals) == [
        (None, 100, 96.67, 100),
        ("books", 100, 193.33, 190),
        ("web", 20, 40, 40),
    ]
    assert plan.filter("taken > 2 * size").isEmpty()


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_documents(spark, ["one hot length"] * 300)

    def sample_rows(df, seed):
        return rows(plan_mix(df, {"web": 1}, share=0.1, seed=seed).filter("copies > 0"))

    assert len(baseline := sample_rows(docs, 1)) == 30
    assert baseline == sample_rows(docs.repartition(7), 1) != sample_rows(docs, 2)


def test_edge_case_rows_are_sampled_as_planned_and_unchanged(odd):
    weights = assign_round_robin_weights(odd, (5, 2))
    assert rows(weights) == [(None, 5.0), ("books", 5.0), ("web", 2.0)]
    plan = plan_mix(odd, weights, 1.5, 2).collect()
    mixed = mix_documents(odd, weights, 1.5, 2)
    sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text in collect_ids_and_texts(odd)
    )
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    output_rows = mixed.collect()
    input_rows = odd.collect()
    assert mixed.dtypes == odd.dtypes and all(row in input_rows for row in output_rows)
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in output_rows) == planned_copies


def test_corpus_without_words_produces_empty_mix(spark, nothing):
    assert mix_documents(nothing, assign_round_robin_weights(nothing, [1])).isEmpty()
    plan = plan_mix(make_documents(spark, [None, ""]), {"web": 1, "books": 1})
    assert rows(plan.select("target", "taken")) == [(0.0, 0)] * 2
