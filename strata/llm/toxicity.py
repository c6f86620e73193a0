"""Toxic span and document detection with a word-level linear-chain conditional random field (CRF).

The CRF is trained on tagged tokens. When only document labels are available, tags are derived from
them: a word in a toxic document is tagged toxic if it occurs almost exclusively in toxic documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strata.llm.batches import Columns, filter_texts, map_texts, iter_text_slices
from strata.llm.crf import forward_backward
from strata.llm.fitting import calibrate, labelled_sample, minimize, sigmoid
from strata.llm.texts import (
    LOW_BYTE_MASKS,
    Pieces,
    Texts,
    sizes_to_offsets,
    mix64,
    sum_segments,
)

THRESHOLD = 0.5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_STEM_BYTES = (4, 5, 6, 7, 8)

# A word or stem is a toxicity marker if both its lift (rate in toxic over non-toxic documents) and
# its likelihood-ratio test statistic reach these thresholds.
_MARKER_LIFT = 20
_MARKER_MIN_SUPPORT = 20

_REGULARIZATION = 0.1
_MAX_ITERATIONS = 30

# Process the training sample in batches, since the arrays are many times larger than the text.
_BYTES_AT_ONCE, _TOKENS_AT_ONCE = 1 << 18, 1 << 16

Tagger = Callable[[Pieces, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """CRF with ``weights`` for hashed ``features`` and a ``bias`` for the toxic tag.

    ``stay`` is the toxic-to-toxic transition weight.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    calibration: np.ndarray

    def marginals(self, tokens: Pieces) -> np.ndarray:
        """Return each token's probability of being toxic."""
        features, word_indices = _extract_features(tokens)
        emissions = (
            np.r_[self.weights, 0][_lookup_features(features, self.features)].sum(
                axis=0
            )
            + self.bias
        )
        return forward_backward(
            emissions[word_indices], tokens.bounds, self.stay
        ).marginals

    def scores(self, tokens: Pieces, marginals: np.ndarray) -> np.ndarray:
        """Return each text's probability of being toxic."""
        log_odds = (
            _compute_score_features(tokens, marginals) @ self.calibration[:-1]
            + self.calibration[-1]
        )
        return np.where(tokens.counts > 0, sigmoid(log_odds), 0)


def tag_marker_words(tokens: Pieces, toxic: np.ndarray) -> np.ndarray:
    """Tag the words in ``toxic`` texts that occur almost exclusively in toxic texts.

    A rare word may do so by chance, so the word or one of its stems must pass a significance test.
    """
    features, word_indices = _extract_features(tokens)
    class_sizes = np.bincount(toxic, minlength=2)[:, None] + 1.0

    has_lift, has_support = np.zeros((2, *features.shape), bool)
    for feature_type, hashes in enumerate(features):
        distinct_hashes, word_to_feature = np.unique(hashes, return_inverse=True)
        doc_counts = np.zeros((2, len(distinct_hashes)), np.int64)
        for text_indices, token_slice in _iter_token_batches(tokens.bounds):
            text_ids, feature_ids = _distinct_pairs(
                text_indices, word_to_feature[word_indices[token_slice]]
            )
            np.add.at(
                doc_counts.ravel(),
                toxic[text_ids] * len(distinct_hashes) + feature_ids,
                1,
            )
        batches = np.array_split(
            doc_counts, len(distinct_hashes) // _TOKENS_AT_ONCE + 1, axis=1
        )
        checks = np.hstack(
            [_check_lift_and_support(batch + 1e-9, class_sizes) for batch in batches]
        )
        has_lift[feature_type], has_support[feature_type] = checks[:, word_to_feature]
    is_marker = has_lift[0] & (has_lift & has_support).any(axis=0)
    return is_marker[word_indices] & np.repeat(toxic, tokens.counts)


def _check_lift_and_support(
    doc_counts: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return lift and support masks from each feature's non-toxic and toxic document counts."""
    rates = doc_counts / class_sizes
    pooled = doc_counts.sum(axis=0) / class_sizes.sum()
    log_ratios = doc_counts * np.log(rates / pooled) + (
        class_sizes - doc_counts
    ) * np.log((1 - rates) / (1 - pooled))
    has_lift = rates[1] >= _MARKER_LIFT * rates[0]
    return np.stack([has_lift, 2 * log_ratios.sum(axis=0) >= _MARKER_MIN_SUPPORT])


def _iter_token_batches(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the per-token text indices and the token slice for each batch of whole texts."""
    batch_starts = np.flatnonzero(np.diff(bounds[:-1] // _TOKENS_AT_ONCE, prepend=-1))
    for start, stop in pairwise([*batch_starts, len(bounds) - 1]):
        text_indices = np.repeat(
            np.arange(start, stop), np.diff(bounds[start : stop + 1])
        )
        yield text_indices, slice(bounds[start], bounds[stop])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 8_000,
    max_bytes: int = 12 << 20,
    tagger: Tagger = tag_marker_words,
) -> ToxicityModel:
    """Fit the CRF and calibrate its document scores on a bounded ``labelled_sample``.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label``. ``tagger`` takes the sample's
    tokens and labels and tags each token; pass your own to train from a word list or annotations.
    If no token is tagged, e.g. with no toxic examples, the model predicts everything as non-toxic.
    """
    sample = labelled_sample(docs, labels, label, max_rows, max_bytes)
    train_mask, holdout_mask = sample.split()
    tokens = _tokenize_selected(sample.texts)
    tags = tagger(tokens, sample.positive)[np.repeat(train_mask, tokens.counts)]
    bounds = sizes_to_offsets(tokens.counts[train_mask])
    del tokens
    if not tags.any():
        empty_features = np.zeros(0, np.uint64)
        return ToxicityModel(
            empty_features, np.zeros(0), -30.0, 0.0, np.array([0, 0, -30.0])
        )
    model = _fit_crf(
        *_extract_features(_tokenize_selected(sample.texts, train_mask)), bounds, tags
    )
    batches = map(tokenize, _iter_selected_texts(sample.texts, holdout_mask))
    score_features = np.vstack(
        [_compute_score_features(tokens, model.marginals(tokens)) for tokens in batches]
    )
    calibration = calibrate(
        score_features, sample.positive[holdout_mask], sample.weights[holdout_mask]
    )
    return replace(model, calibration=calibration)


def _iter_selected_texts(texts: pa.Array, mask: np.ndarray | bool) -> Iterator[Texts]:
    batch = pa.record_batch({"text": texts, "wanted": np.full(len(texts), mask)})
    for rows, text_batch in iter_text_slices([batch], _BYTES_AT_ONCE):
        yield Texts.of(text_batch.arrow().filter(rows["wanted"]))


def _tokenize_selected(texts: pa.Array, mask: np.ndarray | bool = True) -> Pieces:
    """Tokenize the texts selected by ``mask``, using little more memory than the result needs."""
    pa.default_memory_pool().release_unused()
    raw, offsets, bounds, starts, bytes_read = (
        bytearray(),
        bytearray(8),
        bytearray(8),
        bytearray(),
        0,
    )
    for text_batch in _iter_selected_texts(texts, mask):
        tokens = tokenize(text_batch)
        offsets += (tokens.offsets[1:] + len(raw)).tobytes()
        bounds += (tokens.bounds[1:] + len(starts) // 8).tobytes()
        starts += (tokens.starts + bytes_read).tobytes()
        raw += tokens.raw
        bytes_read += len(text_batch.raw)
    return Pieces(
        bytes(raw), *(np.frombuffer(b, np.int64) for b in (offsets, bounds, starts))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``spans`` for each row.

    ``predicted`` is 1 if ``score >= threshold``. A span is a run of tokens with a toxic probability
    of at least 0.5, reported as ``start`` and ``end`` code point offsets and its maximum
    ``probability``. Texts with no words, including nulls, score 0.

    Each row is scored independently and in full, including duplicates and rows with a null id.
    Other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: Texts) -> Columns:
        tokens = tokenize(texts)
        marginals = broadcast_model.value.marginals(tokens)
        return [
            broadcast_model.value.scores(tokens, marginals),
            _extract_toxic_spans(texts, tokens, marginals),
        ]

    schema = "score double, spans array<struct<start bigint, end bigint, probability double>>"
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return map_texts(docs, score_batch, schema).select(
        "doc_id", "score", predicted, "spans"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_non_toxic(texts: Texts) -> np.ndarray:
        tokens = tokenize(texts)
        return (
            broadcast_model.value.scores(
                tokens, broadcast_model.value.marginals(tokens)
            )
            < threshold
        )

    return filter_texts(docs, is_non_toxic)


def tokenize(texts: Texts) -> Pieces:
    """Split into alphanumeric tokens. Common non-ASCII quotes, dashes and spaces also delimit."""
    data = texts.data.copy()
    # In UTF-8, Latin-1 symbols start with C2 and general punctuation starts with E2 80.
    for is_lead_byte, size in (data[:-1] == 0xC2, 2), (
        (data[:-2] == 0xE2) & (data[1:-1] == 0x80),
        3,
    ):
        data[np.flatnonzero(is_lead_byte)[:, None] + np.arange(size)] = ord(" ")
    return Texts(data.tobytes(), texts.offsets).split(_SEPARATORS)


def _extract_features(tokens: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes, one column per distinct word, and each token's column index."""
    words, word_indices = tokens.lower().distinct()
    words = Texts.of(pc.utf8_lower(words.arrow()))
    prefixes, sizes = words.heads(), words.sizes
    stems = [
        mix64(
            mix64(prefixes & LOW_BYTE_MASKS[size])
            + np.uint64(2 * size)
            + (sizes > size)
        )
        for size in _STEM_BYTES
    ]
    return np.stack([words.hashes(), *stems]), word_indices


def _lookup_features(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each feature in ``vocabulary``, or -1 if it is missing."""
    indices = pc.index_in(features.ravel(), pa.array(vocabulary, pa.uint64()))
    return indices.fill_null(-1).to_numpy().reshape(features.shape)


def _fit_crf(
    features: np.ndarray, word_indices: np.ndarray, bounds: np.ndarray, tags: np.ndarray
) -> ToxicityModel:
    """Fit the CRF by maximizing the likelihood of ``tags``, with texts delimited by ``bounds``.

    Weights are learned only for features of toxic tokens and for non-toxic words that share one.
    """
    is_toxic_feature = (
        _lookup_features(features, features[:, word_indices[tags]].ravel()) >= 0
    )
    vocabulary = np.union1d(
        features[is_toxic_feature], features[0, is_toxic_feature.any(axis=0)]
    )
    vocab_indices = _lookup_features(features, vocabulary)
    word_ids = np.nonzero(vocab_indices >= 0)[1]
    feature_ids = vocab_indices[vocab_indices >= 0]
    n_transitions = np.isin(
        np.flatnonzero(tags[1:] & tags[:-1]) + 1, bounds, invert=True
    ).sum()
    pa.default_memory_pool().release_unused()

    def count_features(token_probs: np.ndarray, n_transitions: float) -> np.ndarray:
        word_counts = np.bincount(word_indices, token_probs, features.shape[1])
        return np.r_[
            np.bincount(feature_ids, word_counts[word_ids], len(vocabulary)),
            token_probs.sum(),
            n_transitions,
        ]

    observed = count_features(tags, n_transitions)
    # Scale each parameter so that frequent and rare features converge at a similar rate.
    scale = 1 / np.sqrt(observed + 1)
    penalties = np.r_[np.full(len(vocabulary), _REGULARIZATION), 1e-4, _REGULARIZATION]

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        emissions = (
            np.bincount(word_ids, weights[feature_ids], features.shape[1]) + weights[-2]
        )
        posterior = forward_backward(emissions[word_indices], bounds, weights[-1])
        expected = count_features(posterior.marginals, posterior.expected_stays)
        loss = posterior.log_partition + weights @ (penalties * weights / 2 - observed)
        return loss, (expected - observed + penalties * weights) * scale

    initial_weights = np.r_[np.zeros(len(vocabulary)), np.log(tags.mean()), 0]
    weights = (
        minimize(compute_loss_and_gradient, initial_weights / scale, _MAX_ITERATIONS)
        * scale
    )
    return ToxicityModel(
        vocabulary, weights[:-2], weights[-2], weights[-1], np.zeros(3)
    )


def _compute_score_features(tokens: Pieces, marginals: np.ndarray) -> np.ndarray:
    """Return log1p of each text's expected toxic token count and total token count."""
    expected = sum_segments(marginals, tokens.bounds, np.float64)
    return np.log1p(np.c_[expected, tokens.counts])


def _extract_toxic_spans(
    texts: Texts, tokens: Pieces, marginals: np.ndarray
) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    text_indices = np.searchsorted(tokens.bounds, toxic_indices, "right") - 1
    runs = np.flatnonzero(
        (np.diff(toxic_indices, prepend=-2) > 1)
        | (np.diff(text_indices, prepend=-1) > 0)
    )
    first = toxic_indices[runs]
    last = np.maximum.reduceat(toxic_indices, runs)
    text_indices = text_indices[runs]

    continuation_offsets = np.flatnonzero(~texts.code_point_starts())
    byte_offsets = np.stack(
        [
            texts.offsets[text_indices],
            tokens.starts[first],
            tokens.starts[last] + tokens.sizes[last],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [
            start - text_start,
            end - text_start,
            np.maximum.reduceat(marginals[toxic_indices], runs),
        ],
        ["start", "end", "probability"],
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )
