"""Forward-backward inference for a linear-chain conditional random field (CRF) with binary tags.

A tag sequence scores the emission of each token tagged 1, plus a weight for each 1 -> 1 transition.
With two tags, any transition matrix can be reduced to this form. Whole sequences are batched into
a single chain, separated by tokens that cannot be tagged 1.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Emissions beyond this magnitude are effectively certain, and are clipped to avoid overflow.
_MAX_LOG_POTENTIAL = 60.0

_TOKENS_PER_BATCH = 1 << 16


class Posterior(NamedTuple):
    """``marginals`` is each token's probability of tag 1. Other fields sum over all sequences."""

    marginals: np.ndarray
    expected_stays: float
    log_partition: float


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transition_weight: float
) -> Posterior:
    """Compute the posterior for the sequences of ``emissions`` delimited by ``offsets``."""
    batch_starts = np.flatnonzero(
        np.diff(offsets // _TOKENS_PER_BATCH, prepend=-1)
    ).tolist()
    batches = [
        offsets[start : end + 1]
        for start, end in pairwise([*batch_starts, len(offsets)])
    ]
    posteriors = [
        _forward_backward_batch(
            emissions[batch[0] : batch[-1]], batch - batch[0], transition_weight
        )
        for batch in batches
    ]
    marginals, transition_counts, log_partitions = zip(*posteriors, strict=True)
    return Posterior(
        np.concatenate(marginals), sum(transition_counts), sum(log_partitions)
    )


def _forward_backward_batch(
    emissions: np.ndarray, offsets: np.ndarray, transition_weight: float
) -> Posterior:
    odds = np.insert(
        np.exp(np.clip(emissions, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL)),
        offsets[1:],
        0,
    )
    transition_factor = np.exp(transition_weight)
    ones = np.ones(len(odds))
    forward = (
        odds * _propagate_messages(transition_factor * odds, ones, odds, ones)[:-1]
    )
    backward = _propagate_messages(
        transition_factor * odds[::-1], ones, odds[::-1], ones
    )[-2::-1]

    marginals = forward * backward
    marginals /= 1 + marginals
    transition_odds = transition_factor * forward[:-1]
    return Posterior(
        np.delete(marginals, offsets[1:] + np.arange(len(offsets) - 1)),
        float((marginals[1:] * transition_odds / (1 + transition_odds)).sum()),
        float(
            np.log1p(forward).sum()
            + np.maximum(emissions - _MAX_LOG_POTENTIAL, 0).sum()
        ),
    )


def _propagate_messages(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return all messages of the recurrence ``m -> (a m + b) / (c m + d)``, starting with 1.

    Two steps compose into one of the same form, so a prefix scan that recursively halves the chain
    computes every message exactly in O(log n) array operations.
    """
    messages = np.ones(len(a) + 1)
    if len(a) > 1:
        a1, b1, c1, d1 = (coeff[:-1:2] for coeff in (a, b, c, d))
        a2, b2, c2, d2 = (coeff[1::2] for coeff in (a, b, c, d))
        composed = (
            a2 * a1 + b2 * c1,
            a2 * b1 + b2 * d1,
            c2 * a1 + d2 * c1,
            c2 * b1 + d2 * d1,
        )
        scale = 1 / (composed[2] + composed[3])
        messages[::2] = _propagate_messages(*(coeff * scale for coeff in composed))
    previous = messages[:-1:2]
    messages[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + d[::2])
    return messages
