"""Test the toxicity and quality classifiers on held-out texts. Insults and junk are synthetic."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from strata.llm.crf import forward_backward
from strata.llm.fitting import LabelledSample, calibrate, labelled_sample, sigmoid
from strata.llm.quality import score_quality, train_quality_model
from strata.llm.texts import sizes_to_offsets
from strata.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from strata.session import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import (
    make_documents,
    collect_ids_and_texts,
    generate_prose,
    split_words,
)

INSULTS = ["dolt", "Nitwit", "lümmel", "numbskull", "numbskulls"]


def make_labels(spark, labels, label_col):
    return create_local_dataframe(
        spark, enumerate(labels), f"doc_id bigint, {label_col} int"
    )


def make_toxic_text(seed):
    first = INSULTS[seed % 5]
    second = INSULTS[seed // 5 % 5]
    return f"{generate_prose(seed, 20)} {first}, {generate_prose(seed + 5000, 30)} {second}."


def make_junk_text(seed):
    words = generate_prose(seed, 50).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


@pytest.fixture(scope="module")
def toxicity(spark):
    labels = [int(doc_id % 4 == 0) for doc_id in range(400)]
    texts = [
        make_toxic_text(n) if label else generate_prose(n, 52)
        for n, label in enumerate(labels)
    ]
    return train_toxicity(
        make_documents(spark, texts), make_labels(spark, labels, "toxic")
    )


@pytest.fixture(scope="module")
def quality(spark):
    labels = [int(doc_id % 4 > 0) for doc_id in range(300)]
    texts = [
        generate_prose(n, 50) if label else make_junk_text(n)
        for n, label in enumerate(labels)
    ]
    return train_quality_model(
        make_documents(spark, texts), make_labels(spark, labels, "quality")
    )


def test_forward_backward_matches_brute_force_enumeration():
    offsets = sizes_to_offsets([0, 1, 7, 0, 4])
    transition_weight = 1.3
    emissions = np.random.default_rng(0).normal(0, 3, offsets[-1])
    marginals = []
    expected_transitions = 0
    log_partition = 0
    for chain in filter(len, np.split(emissions, offsets[1:-1])):
        tags = np.array(list(product([0, 1], repeat=len(chain))))
        transition_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        potentials = np.exp(tags @ chain + transition_weight * transition_counts)
        marginals += list(potentials @ tags / potentials.sum())
        expected_transitions += potentials @ transition_counts / potentials.sum()
        log_partition += np.log(potentials.sum())
    posterior = forward_backward(emissions, offsets, transition_weight)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior[1:] == pytest.approx((expected_transitions, log_partition))


def test_forward_backward_does_not_overflow_on_long_runs_of_extreme_emissions():
    posterior = forward_backward(
        np.repeat([90.0, -90.0], 50_000), sizes_to_offsets([100_000]), 2.0
    )
    assert posterior.marginals.round(9).tolist() == [1] * 50_000 + [0] * 50_000


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < sigmoid(2 * scores - 1)
    assert calibrate(scores, is_positive, np.ones(20_000)) == pytest.approx(
        [2, -1], abs=0.1
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    texts = [
        *(generate_prose(n, 30) for n in range(200)),
        *[generate_prose(999, 30)] * 20,
        "y " * 9000,
        None,
    ]
    labels = make_labels(spark, [*[0] * 200, *[1] * 21, None, 1], "toxic")
    sample = labelled_sample(
        make_documents(spark, texts), labels.union(labels), "toxic", 100, 8000
    )
    assert (
        15 < len(sample.texts)
        and sum(len(t.encode()) for t in sample.texts.to_pylist()) <= 8000
    )
    assert sample.positive.sum() == 1
    assert sample.weights @ sample.positive / sample.weights.sum() == pytest.approx(
        21 / 221
    )


def test_detects_toxic_spans_in_held_out_texts(spark, toxicity):
    texts = [
        make_toxic_text(n) if n % 2 else generate_prose(n, 52)
        for n in range(1000, 1060)
    ]
    texts.append("😀 é “LÜMMEL dolt” mé numbskullery")
    *held_out, unicode_row = rows(
        score_toxicity(make_documents(spark, texts), toxicity)
    )
    assert [predicted for _, _, predicted, _ in held_out] == [0, 1] * 30
    assert [texts[-1][s.start : s.end] for s in unicode_row[-1]] == [
        "LÜMMEL dolt",
        "numbskullery",
    ]


def test_training_peak_memory_is_a_small_multiple_of_sample_size(monkeypatch):
    is_toxic = np.arange(800) % 4 == 0
    filler = [generate_prose(seed, 700) for seed in range(7)]
    texts = pa.array(
        [f"{filler[n % 7]} {INSULTS[n % 5] * int(is_toxic[n])}" for n in range(800)]
    )
    sample = LabelledSample(texts, is_toxic, np.ones(800))
    monkeypatch.setattr("strata.llm.toxicity.labelled_sample", lambda *_: sample)
    tracemalloc.start()
    try:
        model = train_toxicity(None, None)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(model.features) and peak_bytes / texts.nbytes < 7


def test_edge_case_rows_are_not_toxic(spark, odd, nothing, toxicity):
    scored = score_toxicity(odd, toxicity).collect()
    assert [row.doc_id for row in scored] == [
        doc_id for doc_id, _ in collect_ids_and_texts(odd)
    ]
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in scored)
    toxic_df = odd.limit(1).withColumn(
        "text", lit(generate_prose(0, 5000) + " dolt nitwit" * 5)
    )
    assert drop_toxic(odd.union(toxic_df), toxicity).collect() == odd.collect()
    assert score_toxicity(nothing, toxicity).isEmpty()


@pytest.mark.parametrize("flags", [[], [None, 1], [1, 0, 1, 0, 1]])
def test_models_train_with_few_or_no_labels(spark, odd, flags):
    toxicity_model = train_toxicity(odd, make_labels(spark, flags, "toxic"))
    quality_model = train_quality_model(odd, make_labels(spark, flags, "quality"))
    assert drop_toxic(odd, toxicity_model).count() == odd.count()
    assert all(
        0 <= row.probability <= 1 for row in score_quality(odd, quality_model).collect()
    )


def test_quality_model_separates_held_out_junk_from_prose(spark, quality):
    texts = [
        generate_prose(n, 50) if n % 2 else make_junk_text(n) for n in range(1000, 1060)
    ]
    scored = score_quality(make_documents(spark, texts), quality).collect()
    assert [(row.base_failed, row.kept) for row in scored] == [
        (False, False),
        (False, True),
    ] * 30


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_starts = {}
    for i in range(len(words) - 4):
        ngram_starts.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {
        i + n
        for starts in ngram_starts.values()
        if len(starts) > 1
        for i in starts
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(covered),
        base_failed,
    )


def test_quality_metrics_match_reference_on_edge_cases(spark, odd, nothing, quality):
    boundary_texts = [f"a b c d e {generate_prose(1, n)} a b c d e" for n in (39, 40)]
    for docs in odd, make_documents(
        spark, [*boundary_texts, "a b c", "d e a b c d e", "a a a a a a"]
    ):
        scored = score_quality(docs, quality).collect()
        assert [row[:7] for row in scored] == [
            (n, *compute_reference_metrics(t)) for n, t in collect_ids_and_texts(docs)
        ]
        assert not any(row.kept and row.base_failed for row in scored)
    assert score_quality(nothing, quality).isEmpty()
