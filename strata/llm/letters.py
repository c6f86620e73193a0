"""Vectorized pruning of text pairs using a tight lower bound on their edit distance.

The bound is the edit distance between the texts' character classes. Only the diagonal band of the
dynamic programming (DP) matrix reachable within the edit limit is computed, 64 rows at a time with
a bit-parallel algorithm (Myers, 1999). A pair is pruned as soon as it exceeds the limit.
"""

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from strata.llm.texts import Texts, sizes_to_offsets

WORD_BITS = 64
NUM_CHAR_CLASSES = 64

# Vectorization does not pay off below the minimum; batches above the maximum exceed the CPU cache.
_MIN_PAIRS, _MAX_PAIRS = 32, 4096
_MAX_CELLS = 1 << 21


def max_edit_distance(longer_len: np.ndarray, min_similarity: float) -> np.ndarray:
    return ((1 - min_similarity) * longer_len + 1e-9).astype(np.int32)


def encode_char_classes(texts: Texts) -> np.ndarray:
    """Map each code point to a small class id. Equal code points get the same id."""
    return texts.data[np.roll(texts.code_point_starts(), -1)] % NUM_CHAR_CLASSES


def build_class_bitmasks(char_classes: np.ndarray) -> np.ndarray:
    """Return a bitmask of positions for each row and character class, flattened row by row."""
    bitmasks = np.zeros(len(char_classes) * NUM_CHAR_CLASSES, np.uint64)
    offsets = np.arange(len(char_classes)) * NUM_CHAR_CLASSES
    for position, column in enumerate(char_classes.T):
        bitmasks[offsets + column] |= np.uint64(1 << position)
    return bitmasks


class CharClassBatch:
    """A batch of texts encoded as character classes."""

    def __init__(self, texts: Texts):
        self._lengths = pc.utf8_length(texts.arrow()).to_numpy()
        padding = 2 * (self._lengths.max(initial=0) + WORD_BITS)
        self._classes = np.pad(encode_char_classes(texts), padding)
        self._starts = sizes_to_offsets(self._lengths) + padding

    def may_be_similar(
        self, a: np.ndarray, b: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Flag the pairs of batch indices whose texts may be similar, with no false negatives."""
        a, b = np.where(self._lengths[a] >= self._lengths[b], (a, b), (b, a))
        max_edits = max_edit_distance(self._lengths[a], min_similarity)
        is_candidate = self._lengths[a] - self._lengths[b] <= max_edits
        width_bins = (2 * np.log2(WORD_BITS + max_edits)).astype(int)
        for width_bin in np.unique(width_bins[is_candidate]):
            indices = np.flatnonzero(is_candidate & (width_bins == width_bin))
            chunk_size = np.clip(
                _MAX_CELLS // (WORD_BITS + max_edits[indices].max()), 1, _MAX_PAIRS
            )
            for chunk in np.array_split(indices, -(-len(indices) // chunk_size)):
                is_candidate[chunk] = self._may_be_within(
                    a[chunk], b[chunk], max_edits[chunk]
                )
        return is_candidate

    def _may_be_within(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Flag the pairs whose edit distance may be at most ``max_edits``.

        Each DP matrix has one row per character of the longer text ``a``. In the current ``row``,
        ``base_cost`` is the value ``left_band`` columns left of the diagonal, and ``deltas`` holds
        the horizontal differences from there. Columns left of the matrix add their distance to it.
        """
        longer_len = self._lengths[a]
        len_diff = self._lengths[a] - self._lengths[b]
        columns = np.arange(WORD_BITS + max_edits.max())[:, None]
        base_cost = left_band = (max_edits + len_diff) // 2
        deltas = np.where(columns < left_band, np.int8(-1), np.int8(1))
        is_candidate = np.ones(len(a), bool)
        active = np.arange(len(a))
        row = 0
        while len(active) >= _MIN_PAIRS:
            height = np.minimum(longer_len[active] - row, WORD_BITS)
            unique_a, inverse = np.unique(a[active], return_inverse=True)
            bitmasks = build_class_bitmasks(self._stretches(unique_a, row, WORD_BITS))
            char_classes = self._stretches(
                b[active], row - left_band[active], len(columns)
            )
            deltas = _advance_row_deltas(
                deltas, height, bitmasks, inverse * NUM_CHAR_CLASSES, char_classes
            )

            # Every value on the diagonal through the last cell is a lower bound on the distance.
            to_diagonal = columns < height + left_band[active] - len_diff[active]
            is_candidate[active] = (
                base_cost + height + (deltas * to_diagonal).sum(axis=0)
                <= max_edits[active]
            )
            row += WORD_BITS
            still_active = is_candidate[active] & (longer_len[active] > row)
            base_cost = (base_cost + height + deltas[:WORD_BITS].sum(axis=0))[
                still_active
            ]
            overlap = deltas[WORD_BITS:].compress(still_active, axis=1)
            active = active[still_active]
            deltas = np.vstack([overlap, np.ones((WORD_BITS, len(active)), np.int8)])
        return is_candidate

    def _stretches(
        self, indices: np.ndarray, start: np.ndarray | int, size: int
    ) -> np.ndarray:
        """Return a window of classes per text. Values outside a text do not affect its distance."""
        return sliding_window_view(self._classes, size)[self._starts[indices] + start]


def _advance_row_deltas(
    deltas: np.ndarray,
    height: np.ndarray,
    bitmasks: np.ndarray,
    offsets: np.ndarray,
    char_classes: np.ndarray,
) -> np.ndarray:
    """Advance the horizontal ``deltas`` of each DP matrix by ``height`` rows."""
    pos_deltas = (deltas > 0).view(np.uint8)
    neg_deltas = (deltas < 0).view(np.uint8)
    last_bit = (height - 1).astype(np.uint64)
    v_neg = np.zeros(len(height), np.uint64)
    v_pos = ~v_neg
    for column, pos_carry, neg_carry in zip(
        np.ascontiguousarray(char_classes.T), pos_deltas, neg_deltas
    ):
        matches = bitmasks.take(offsets + column) | v_neg | neg_carry
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        h_pos_shifted = h_pos << 1 | pos_carry
        h_neg_shifted = h_neg << 1 | neg_carry
        pos_carry[:], neg_carry[:] = h_pos >> last_bit, h_neg >> last_bit
        v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
        v_neg = diag_zero & h_pos_shifted
    return (pos_deltas & 1).view(np.int8) - (neg_deltas & 1).view(np.int8)
