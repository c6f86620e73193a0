"""Re-Pair grammar compression for token ids, where each rule replaces a frequent pair of symbols.

The original algorithm (Larsson and Moffat, "Off-line dictionary-based compression", 2000) replaces
only the most frequent pair at each step. A pair that is more frequent than both overlapping pairs
would be replaced before them anyway, so each vectorized pass here replaces all such pairs at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strata.llm.texts import sizes_to_offsets, mix64

# A rule needs about three uses to offset its own storage cost.
_MIN_PAIR_FREQUENCY = 3
_HEADER_DTYPE = np.dtype(
    [(name, "<u8") for name in ("terminals", "rules", "symbols", "length_bits")]
)


@dataclass(frozen=True)
class Grammar:
    """A token id sequence compressed with Re-Pair.

    Symbols below ``terminals`` are token ids, and symbol ``terminals + r`` expands to the pair
    ``rules[r]``. ``lengths`` holds the number of ids that each symbol expands to.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only symbols overlapping the range."""
        offsets = sizes_to_offsets(self.lengths[self.sequence])
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_idx]
            symbols = np.r_[left, right]
            positions = np.r_[positions, positions + self.lengths[left]]
        return ids[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> bytes:
        """Serialize as four little-endian uint64s, then bit-packed rules, lengths and sequence."""
        symbol_bits = len(self.lengths).bit_length()
        length_bits = int(self.lengths.max()).bit_length()
        header = self.terminals, len(self.rules), len(self.sequence), length_bits
        return (
            np.array(header, _HEADER_DTYPE).tobytes()
            + _pack_bits(self.rules.ravel(), symbol_bits)
            + _pack_bits(self.lengths[self.terminals :], length_bits)
            + _pack_bits(self.sequence, symbol_bits)
        )

    @staticmethod
    def from_bytes(data: bytes) -> "Grammar":
        n_terminals, n_rules, n_symbols, length_bits = np.frombuffer(
            data, _HEADER_DTYPE, 1
        ).item()
        symbol_bits = (n_terminals + n_rules).bit_length()
        offset = _HEADER_DTYPE.itemsize
        sections = []
        layout = (
            (2 * n_rules, symbol_bits),
            (n_rules, length_bits),
            (n_symbols, symbol_bits),
        )
        for count, bit_width in layout:
            n_bytes = -(-count * bit_width // 8)
            sections.append(
                _unpack_bits(data[offset : offset + n_bytes], count, bit_width)
            )
            offset += n_bytes
        rules, lengths, sequence = sections
        lengths = np.r_[np.ones(n_terminals, np.uint32), lengths]
        return Grammar(n_terminals, rules.reshape(-1, 2), lengths, sequence)


def compress(ids: np.ndarray) -> Grammar:
    """Iteratively replace frequent pairs with new symbols until no pair qualifies for a rule."""
    sequence = ids.astype(np.uint32)
    n_terminals = int(sequence.max(initial=0)) + 1
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(n_terminals, np.uint32)
    is_candidate = np.ones(len(sequence), bool)
    while len(sequence) >= 2 * _MIN_PAIR_FREQUENCY:
        pairs, positions, rule_indices = _find_frequent_pairs(sequence, is_candidate)
        if not len(pairs):
            break
        sequence[positions] = len(lengths) + rule_indices
        is_candidate[positions] = is_candidate[positions + 1]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[keep_mask]
        is_candidate = is_candidate[keep_mask]
        rules = np.vstack([rules, pairs])
        lengths = np.r_[lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
    return Grammar(n_terminals, rules, lengths, sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pairs to replace, their non-overlapping positions, and the pair index at each.

    Later merges cannot make an infrequent pair frequent, so its positions are cleared in place in
    ``is_candidate`` and never recounted. This keeps the many late passes cheap.
    """
    positions = np.flatnonzero(is_candidate[:-1])
    keys = np.ndarray(len(sequence) - 1, np.uint64, sequence, strides=(4,))[positions]
    encoded = pa.array(keys).dictionary_encode()
    pairs = encoded.dictionary.to_numpy()
    pair_ids = encoded.indices.to_numpy().astype(np.intp)
    counts = np.bincount(pair_ids)
    is_candidate[positions] = (counts >= _MIN_PAIR_FREQUENCY).take(pair_ids)

    # Pairs overlap within a run of identical symbols, so count only every other position.
    overlaps_next = np.diff(positions) == 1
    repeats = np.flatnonzero(overlaps_next & (pair_ids[:-1] == pair_ids[1:])) + 1
    first_repeats = np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-1) > 1))
    overlapping = repeats[(repeats - first_repeats) % 2 == 0]
    np.subtract.at(counts, pair_ids[overlapping], 1)

    # Break ties by hash so that each pass merges pairs throughout a long repeated passage.
    ranks = np.zeros(len(pairs), np.int64)
    frequent_ids = np.flatnonzero(counts >= _MIN_PAIR_FREQUENCY)
    ranks[frequent_ids[np.argsort(mix64(pairs[frequent_ids]))]] = np.arange(
        len(frequent_ids)
    )
    priority = np.where(counts >= _MIN_PAIR_FREQUENCY, counts << 32 | ranks, 0).take(
        pair_ids
    )
    priority[overlapping] = 0
    is_local_max = priority > 0
    outranks_next = priority[:-1] > priority[1:]
    is_local_max[:-1] &= outranks_next | ~overlaps_next
    is_local_max[1:] &= ~(outranks_next & overlaps_next)

    positions = positions.compress(is_local_max)
    pair_ids = pair_ids.compress(is_local_max)
    is_new_rule = np.bincount(pair_ids, minlength=len(pairs)) >= _MIN_PAIR_FREQUENCY
    replace_mask = is_new_rule.take(pair_ids)
    rule_indices = (np.cumsum(is_new_rule, dtype=np.int32) - 1).take(
        pair_ids.compress(replace_mask)
    )
    return (
        pairs[is_new_rule].view(np.uint32).reshape(-1, 2),
        positions.compress(replace_mask),
        rule_indices,
    )


def _pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    unpacked = np.unpackbits(values.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(
        unpacked.reshape(-1, 32)[:, :bit_width], bitorder="little"
    ).tobytes()


def _unpack_bits(packed: bytes, count: int, bit_width: int) -> np.ndarray:
    windows = np.ndarray(len(packed) + 1, "<u8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(count) * bit_width
    return (
        windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        & (1 << bit_width) - 1
    ).astype(np.uint32)
