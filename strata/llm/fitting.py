"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from strata.functions.columns import quoted
from strata.llm.batches import iter_text_slices
from strata.llm.texts import mix64
from strata.storage.scratch import workspace


@dataclass(frozen=True)
class LabelledSample:
    """Shuffled texts and their labels. ``weights`` restore the original class proportions."""

    texts: pa.Array
    positive: np.ndarray
    weights: np.ndarray

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Return training and calibration masks, holding out a quarter of each class.

        If either class is too small to hold out a row, both masks select all rows.
        """
        rank = np.where(
            self.positive, self.positive.cumsum(), (~self.positive).cumsum()
        )
        holdout = rank % 4 == 0
        return (
            (~holdout, holdout)
            if len(set(self.positive[holdout])) == 2
            else (rank > 0, rank > 0)
        )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample whole texts, giving each class half of the ``max_rows`` and ``max_bytes`` limits.

    Sampling depends only on document ids. Null ids and null labels are ignored, and an id with
    conflicting labels is treated as positive. Exact and near duplicates are removed so that a model
    does not overfit to frequently repeated texts.
    """
    doc_labels = (
        labels.select(
            "doc_id", (col(quoted(label_col)).cast("double") > 0).alias("positive")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("positive").alias("positive"))
    )
    sort_keys = [xxhash64("doc_id"), xxhash64("text")]
    with workspace(docs.sparkSession) as scratch:
        doc_labels = scratch.materialize(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        class_counts = doc_labels.agg(
            count_if(~col("positive")), count_if("positive")
        ).first()
        # Prefilter by hash so that only about twice the required number of ids are sorted.
        quantile = sort_keys[0] / 2.0**64 + 0.5
        negative, positive = (
            doc_labels.filter(
                (col("positive") == value) & (quantile * total <= max_rows)
            )
            .orderBy(sort_keys[0])
            .limit(max_rows // 2)
            for value, total in zip((False, True), class_counts, strict=True)
        )
        sampled = docs.select("doc_id", "text").join(
            broadcast(negative.union(positive)), "doc_id"
        )
        size = coalesce(octet_length("text"), lit(0))
        sampled = scratch.materialize(sampled.filter(size <= max_bytes // 2).distinct())
        doc_sizes = sampled.select(
            "positive", struct(*sort_keys).alias("draw"), size.alias("size")
        )
        running_bytes = F.sum("size").over(
            Window.partitionBy("positive").orderBy("draw")
        )
        ranked = (
            doc_sizes.orderBy("draw")
            .limit(max_rows)
            .withColumn("so_far", running_bytes)
        )
        selected = ranked.filter(col("so_far") <= max_bytes // 2).select("draw")
        rows = sampled.withColumn("draw", struct(*sort_keys)).join(
            broadcast(selected), "draw"
        )
        table = rows.select(
            "draw.*", make_valid_utf8("text").alias("text"), "positive"
        ).toArrow()

    table = table.sort_by([(name, "ascending") for name in table.column_names[:2]])
    table = table.filter(_is_novel(table))
    positive = table["positive"].to_numpy().astype(bool)
    class_weights = np.array(class_counts) / np.maximum(
        np.bincount(positive, minlength=2), 1
    )
    weights = (
        class_weights[positive.astype(int)] * len(positive) / max(sum(class_counts), 1)
    )
    return LabelledSample(table["text"].combine_chunks(), positive, weights)


def _is_novel(table: pa.Table) -> np.ndarray:
    """Flag texts in which at least half of the word trigrams appear in no earlier text."""
    hash_bits = table.nbytes.bit_length() + 1
    seen = np.zeros(1 << hash_bits, bool)
    is_novel = []
    for _, texts in iter_text_slices(table.to_batches()):
        words = texts.split()
        hashes = words.hashes()
        trigram_hashes = mix64(mix64(hashes) + np.roll(hashes, 1)) + np.roll(hashes, 2)
        for slots in np.split(trigram_hashes >> (64 - hash_bits), words.bounds[1:-1]):
            is_novel.append(2 * seen[slots].sum() <= len(slots))
            seen[slots] = True
    return np.array(is_novel, bool)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(
    log_odds: np.ndarray, targets: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[float, np.ndarray]:
    """Return the weighted logistic loss and its gradient with respect to ``log_odds``."""
    losses = np.logaddexp(0, log_odds) - targets * log_odds
    return (weights * losses).sum(), weights * (sigmoid(log_odds) - targets)


def calibrate(
    scores: np.ndarray, positive: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit coefficients, intercept last, that map the columns of ``scores`` to calibrated log-odds.

    Uses Platt scaling: logistic regression with label smoothing.
    """
    design = np.c_[scores, np.ones(len(scores))]
    n_positive = positive.sum()
    n_negative = (~positive).sum()
    targets = np.where(
        positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(design @ coefs, targets, weights)
        return loss + 0.005 * coefs @ coefs, gradient @ design + 0.01 * coefs

    return minimize(objective, np.zeros(design.shape[1]), steps=100)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS on a convex ``objective`` that returns its value and gradient."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1, np.linalg.norm(gradient))
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step

        while (slope := gradient @ direction) < -1e-7 * (1 + abs(loss)):
            next_loss, next_gradient = objective(params + direction)
            if next_loss <= loss + 1e-4 * slope:
                break
            direction /= 4
        else:
            break
        if direction @ (next_gradient - gradient) > 0:
            history.append((direction, next_gradient - gradient))
        params = params + direction
        loss = next_loss
        gradient = next_gradient
    return params
