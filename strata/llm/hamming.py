"""64-bit SimHash fingerprints, stored as uint64 in NumPy and as bit-identical bigint in Spark."""

import numpy as np

from strata.llm.texts import sum_segments

ALL_BITS_MASK = 2**64 - 1

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def split_mask(mask: int, parts: int) -> list[int]:
    """Split the set bits of ``mask`` into disjoint masks of nearly equal size."""
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [
        sum(bits[len(bits) * i // parts : len(bits) * (i + 1) // parts])
        for i in range(parts)
    ]


def compute_majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each segment in ``bounds``, return the bits set in more than half of its hashes.

    Counts eight bit positions at once using one-byte counters packed into a 64-bit sum. Each sum
    covers at most 255 hashes to avoid overflow.
    """
    chunk_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    bit_counts = np.empty((len(chunk_bounds) - 1, 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_bounds[:-1])
        bit_counts[:, :, bit] = (
            sums.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        )
    totals = sum_segments(
        bit_counts.reshape(-1, 64), np.searchsorted(chunk_bounds, bounds), np.int32
    )
    is_majority = totals > (np.diff(bounds) // 2).astype(np.int32)[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()
