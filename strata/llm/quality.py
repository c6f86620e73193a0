"""Text quality scoring with heuristic rules and calibrated logistic regression on hashed n-grams.

The features are word unigram, word bigram and byte n-gram counts, normalized by text length. The
log-odds can therefore be computed by averaging weight lookups, so scoring never has to build a
feature vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strata.llm.batches import Columns, map_texts, iter_text_slices
from strata.llm.fitting import calibrate, labelled_sample, log_loss, minimize, sigmoid
from strata.llm.texts import Pieces, Texts, sizes_to_offsets, mix64, sum_segments

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_PROBABILITY = 0.5

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_REPEAT_NGRAM_SIZE = 5

_BYTE_NGRAM_SIZES = (2, 4)
_FEATURE_BITS = 18
_MIN_STDDEV = 0.002
_L2_PENALTY = 10.0
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class QualityModel:
    """Linear model with ``weights`` per hashed n-gram and a calibration slope and intercept."""

    weights: np.ndarray
    calibration: np.ndarray

    def margins(self, texts: Texts, words: Pieces) -> np.ndarray:
        return sum(
            sum_segments(self.weights.take(features), offsets, np.float64)
            / np.maximum(np.diff(offsets), 1)
            for features, offsets in _extract_ngram_features(texts, words)
        )

    def probabilities(self, texts: Texts, words: Pieces) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.margins(texts, words) + intercept)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 6_000,
    max_bytes: int = 8 << 20,
) -> QualityModel:
    """Train the classifier on a bounded ``labelled_sample`` and calibrate it on a holdout set.

    ``labels`` contains ``doc_id`` and ``label_col`` (1 for high quality, 0 for low). If the sample
    does not contain both classes, the model predicts a probability of 0.5 for every text.
    """
    sample = labelled_sample(docs, labels, label_col, max_rows, max_bytes)
    model = QualityModel(np.zeros(1 << _FEATURE_BITS, np.float32), np.zeros(2))
    if sample.positive.all() or not sample.positive.any():
        return model
    is_train, is_holdout = sample.split()
    model = replace(
        model,
        weights=_fit_logistic_regression(
            sample.texts.filter(is_train), sample.positive[is_train]
        ),
    )
    holdout_texts = Texts.of(sample.texts.filter(is_holdout))
    margins = model.margins(holdout_texts, holdout_texts.split())
    calibration = calibrate(
        margins, sample.positive[is_holdout], sample.weights[is_holdout]
    )
    return replace(model, calibration=calibration)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, text quality metrics and a ``kept`` flag for each row.

    The metrics count words (``n_words``), code points in words (``word_chars``), characters in
    ``#*$%&|<>`` (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``),
    and words covered by a repeated 5-gram (``n_repeat_words``).

    ``base_failed`` is true if a text has too few words or too many repeated words. ``kept`` is true
    if it passes those checks and its ``probability`` of being high quality is at least
    ``min_probability``. All metrics are 0 for null or empty text.

    Each row is scored independently on its full text, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: Texts) -> Columns:
        words = texts.split()
        symbol_positions = np.flatnonzero(
            np.frombuffer(texts.raw.translate(_IS_SYMBOL), bool)
        )
        return [
            words.counts,
            sum_segments(words.code_point_starts(), words.offsets[words.bounds]),
            np.diff(np.searchsorted(symbol_positions, texts.offsets)),
            _count_repeated_lines(texts, words),
            _count_repeated_words(words),
            broadcast_model.value.probabilities(texts, words),
        ]

    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    schema = (
        ", ".join(f"{name} bigint" for name in metric_cols) + ", probability double"
    )
    fails_rules = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    is_kept = ~fails_rules & (col("probability") >= min_probability)
    return map_texts(docs, compute_metrics, schema).select(
        "doc_id",
        *metric_cols,
        fails_rules.alias("base_failed"),
        is_kept.alias("kept"),
        "probability",
    )


def _count_repeated_lines(texts: Texts, words: Pieces) -> np.ndarray:
    lines = texts.split(b"\n")
    word_start, word_stop = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.sizes]
    )
    line_keys = np.sort(
        (lines.owners() << 32 | lines.distinct()[1])[word_start < word_stop]
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Pieces) -> np.ndarray:
    """Count words in repeated n-grams per text, prefiltering by hash before comparing exactly."""
    text_indices = words.owners()
    word_ids = words.distinct()[1].astype(np.int64)
    n_ngrams = max(0, len(words) - _REPEAT_NGRAM_SIZE + 1)
    columns = [
        text_indices[:n_ngrams],
        *(word_ids[i : i + n_ngrams] for i in range(_REPEAT_NGRAM_SIZE)),
    ]
    hashes = np.zeros(n_ngrams, np.uint64)
    for column in columns:
        hashes = (hashes + column.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mix64(hashes).view(np.int64)

    starts = np.flatnonzero(
        text_indices[:n_ngrams] == text_indices[_REPEAT_NGRAM_SIZE - 1 :]
    )
    for shift in (0, 21, 42):
        buckets = hashes[starts] >> shift & (1 << len(starts).bit_length() + 1) - 1
        starts = starts[np.bincount(buckets)[buckets] > 1]
    ngrams = np.stack([column[starts] for column in columns])
    order = np.lexsort(ngrams)
    is_duplicate = (ngrams[:, order[1:]] == ngrams[:, order[:-1]]).all(axis=0)
    is_repeated = np.zeros(len(words), bool)
    for duplicates in order[1:][is_duplicate], order[:-1][is_duplicate]:
        is_repeated[starts[duplicates, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return sum_segments(is_repeated, words.bounds)


def _extract_ngram_features(
    texts: Texts, words: Pieces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index of every occurrence and per-text offsets."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 1
    # Hashing bigrams by difference maps all immediately repeated words to the same feature.
    ngram_sets = [(hashes, words.bounds), (hashes - prev_hashes, words.bounds)]
    ngram_sets += [(texts.grams(size), texts.offsets) for size in _BYTE_NGRAM_SIZES]
    for salt, (ngrams, offsets) in zip(
        mix64(np.arange(len(ngram_sets), dtype=np.uint64)), ngram_sets
    ):
        ngrams ^= salt
        ngrams *= salt | 1
        ngrams >>= 64 - _FEATURE_BITS
        yield ngrams.view(np.int64), offsets


def _iter_feature_blocks(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield CSR blocks of the feature matrix: row slice, row offsets, feature indices, values."""
    start_row = 0
    for _, chunk in iter_text_slices([pa.record_batch({"text": texts})], 1 << 20):
        for features, offsets in _extract_ngram_features(chunk, chunk.split()):
            sizes = np.diff(offsets)
            flat_indices = (
                np.repeat(np.arange(len(chunk)) << _FEATURE_BITS, sizes) | features
            )
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            rows, features = np.divmod(flat_indices, 1 << _FEATURE_BITS)
            yield (
                slice(start_row, start_row + len(chunk)),
                sizes_to_offsets(np.bincount(rows, minlength=len(chunk))),
                features.astype(np.int32),
                (counts / sizes[rows]).astype(np.float32),
            )
        start_row += len(chunk)


def _fit_logistic_regression(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression on standardized features with balanced class weights."""
    blocks = list(_iter_feature_blocks(texts))

    def matvec(weights: np.ndarray) -> np.ndarray:
        weights = weights.astype(np.float32)
        products = np.zeros(len(labels))
        for rows, offsets, features, values in blocks:
            products[rows] += sum_segments(
                weights.take(features) * values, offsets, np.float64
            )
        return products

    def sum_columns(row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        sums = np.zeros(1 << _FEATURE_BITS)
        for rows, offsets, features, values in blocks:
            np.add.at(
                sums,
                features,
                np.repeat(row_weights[rows], np.diff(offsets)) * values**power,
            )
        return sums

    uniform_weights = np.full(len(labels), 1 / len(labels))
    means = sum_columns(uniform_weights)
    stddevs = np.sqrt(
        np.maximum(sum_columns(uniform_weights, 2) - means**2, 0) + _MIN_STDDEV**2
    )
    sample_weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1] / stddevs
        loss, margin_grads = log_loss(
            matvec(weights) - weights @ means + params[-1], labels, sample_weights
        )
        gradient = (
            sum_columns(margin_grads) - margin_grads.sum() * means
        ) / stddevs + _L2_PENALTY * params[:-1]
        return (
            loss + _L2_PENALTY / 2 * params[:-1] @ params[:-1],
            np.r_[gradient, margin_grads.sum()],
        )

    return (
        minimize(compute_loss_and_gradient, np.zeros(len(means) + 1), _MAX_ITERATIONS)[
            :-1
        ]
        / stddevs
    ).astype(np.float32)
