"""Tests for the language model.

The unigram baseline is compared with a brute-force reference. The network is checked for
correct gradients, normalized probabilities and performance on held-out texts.
"""

import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest

from strata.llm.bilinear import Bilinear
from strata.llm.language_model import score_documents, train_language_model
from tests.compare import rows
from tests.llm.corpus import (
    make_text_batch,
    make_documents,
    collect_ids_and_texts,
    lower_ascii,
    generate_prose,
    split_words,
)


def reference_tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Bilinear(np.full(5, 0.2), rng.normal(size=(16, 4)))
    trigrams = rng.integers(0, 5, (4, 3))
    noise = rng.integers(0, 5, (2, 3))

    def log_likelihood(params):
        total = 0
        for row, (first, second, target) in enumerate(trigrams):
            predicted = np.r_[
                (np.r_[params[first], params[second]] @ params[10:])[:-1], 1
            ]
            odds = np.exp(params[5:10] @ predicted) / 3
            total += (
                np.log(odds[target] / (1 + odds[target]))
                - np.log1p(odds[noise[row // 2]]).sum()
            )
        return total

    params = model.state[:, :-1]
    steps = 1e-6 * np.eye(48).reshape(48, 16, 3)
    numerical_grad = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in steps
    ]
    assert model.gradient(trigrams, noise).ravel() == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_counts_and_base_scores_match_reference_on_edge_cases(odd, either_join):
    train_df = odd.filter("doc_id IS NULL OR doc_id % 4 != 1")
    model = train_language_model(
        train_df, own_words=20, ending_classes=9, broadcast_words=50
    )
    counts = Counter(
        token
        for _, text in collect_ids_and_texts(train_df)
        for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 5),
        )
        for doc_id, text in collect_ids_and_texts(odd)
        for tokens in [reference_tokenize(text)]
        for base_score in [
            sum(log10((counts[token] + 1) / smoothed_total) for token in tokens)
        ]
    ]
    scored = score_documents(odd, model).collect()
    assert model.n_tokens == counts.total()
    assert Counter((*row[:3], round(row.base_score, 5)) for row in scored) == Counter(
        expected
    )
    assert all(isfinite(row.score) and row.score < 0 for row in scored)


def test_token_probabilities_sum_to_one(spark):
    texts = [generate_prose(seed, 200) for seed in range(20)]
    model = train_language_model(
        make_documents(spark, texts), 10, 5, broadcast_words=30
    )
    counts = Counter(split_words(" ".join(texts)))
    lexicon = model.lexicon
    oov_words = [f"#{suffix}" for suffix in [*lexicon.endings.to_pylist(), "???"]]
    trigrams = lexicon.read(make_text_batch(" ".join([*counts, *oov_words])))[2]
    smoothed_counts = (
        np.array([*counts.values(), *[0] * len(oov_words), len(texts)]) + 1
    )
    for context in (0, 0), (8, 3):
        trigrams[:, :2] = context
        symbol_probs = np.exp(model.network.log_probabilities(trigrams))
        assert symbol_probs / lexicon.shares[
            trigrams[:, 2]
        ] @ smoothed_counts == pytest.approx(1, abs=1e-4)


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    phrases = [generate_prose(seed, 6) for seed in range(12)]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(401)]
    held_out = texts.pop()
    model = train_language_model(make_documents(spark, texts))
    reversed_text = " ".join(reversed(held_out.split()))
    scored = score_documents(make_documents(spark, [held_out, reversed_text]), model)
    (*_, base_score, score), (*_, reversed_base_score, reversed_score) = rows(scored)
    assert base_score == pytest.approx(reversed_base_score)
    assert reversed_score < base_score < 0.6 * base_score < score


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark, nothing):
    model = train_language_model(nothing)
    assert score_documents(nothing, model).isEmpty()
    scored = rows(score_documents(make_documents(spark, ["a b"]), model))
    assert scored == [(0, 3, 0, 0.0, pytest.approx(3 * log10(0.5)))]
