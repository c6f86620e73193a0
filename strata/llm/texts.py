"""Text batches stored in a single UTF-8 buffer, so tasks can avoid Python loops over words."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Small enough for a batch to fit in the CPU cache during hashing.
_NGRAM_BATCH_SIZE = 1 << 14


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sum_segments(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive ``bounds``; empty segments sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = _mix_upper_bits(values)
    values ^= values >> 31
    return values


def _mix_upper_bits(values: np.ndarray) -> np.ndarray:
    """Apply only the steps of ``mix64`` that determine the upper 31 bits."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values


@cache
def _build_non_separator_table(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @staticmethod
    def of(array: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return Texts(b"", np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return Texts(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def arrow(self, data_type: pa.DataType = pa.large_string()) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def strings(self) -> list[str]:
        """Decode to Python strings, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self.byte_strings()]

    def byte_strings(self) -> list[bytes]:
        return self.arrow(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(self.raw.lower(), self.offsets)

    def split(self, separators: bytes = WHITESPACE) -> "Pieces":
        """Split on any byte in ``separators`` (whitespace by default), dropping empty pieces."""
        in_piece = np.frombuffer(
            self.raw.translate(_build_non_separator_table(separators)), bool
        )
        continues_piece = np.zeros(len(in_piece) + 1, bool)
        continues_piece[1:-1] = in_piece[1:] & in_piece[:-1]
        continues_piece[self.offsets] = False
        starts = np.flatnonzero(in_piece > continues_piece[:-1])
        ends = np.flatnonzero(in_piece > continues_piece[1:]) + 1
        bounds = np.searchsorted(starts, self.offsets)
        raw = self.raw.translate(None, separators)
        return Pieces(raw, sizes_to_offsets(ends - starts), bounds, starts)

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the batch, returning the distinct texts and each text's index."""
        encoded = self.arrow(pa.large_binary()).dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def code_point_starts(self) -> np.ndarray:
        """Return a boolean mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def grams(self, width: int) -> np.ndarray:
        """Pack the n-gram at each byte into an integer: up to 8 bytes, truncated at text end."""
        grams = self._octets()[:-1] & LOW_BYTE_MASKS[width]
        for remaining in range(1, width):
            grams[
                self.offsets[1:][self.sizes >= remaining] - remaining
            ] &= LOW_BYTE_MASKS[remaining]
        return grams

    def gram_hashes(self, width: int) -> np.ndarray:
        """Return an odd 32-bit hash of each n-gram from ``grams``."""
        grams = self.grams(width)
        hashes = np.empty(len(self.raw), np.uint32)
        for start in range(0, len(grams), _NGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _NGRAM_BATCH_SIZE)
            hashes[batch_slice] = _mix_upper_bits(grams[batch_slice]) >> 32
        hashes |= 1
        return hashes

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each text as an integer."""
        return (
            self._octets()[self.offsets[:-1]]
            & LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Compute feature hashes for short texts from their length and first and last 8 bytes."""
        sizes = self.sizes
        suffix_sizes = np.minimum(sizes, 8)
        suffixes = (
            self._octets()[self.offsets[1:] - suffix_sizes]
            & LOW_BYTE_MASKS[suffix_sizes]
        )
        return mix64(
            mix64(self.heads()) + suffixes * np.uint64(257) + sizes.view(np.uint64)
        )

    def _octets(self) -> np.ndarray:
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Pieces(Texts):
    """The result of a split, where pieces ``bounds[i]:bounds[i + 1]`` belong to text ``i``.

    ``starts`` holds each piece's byte offset in the source batch.
    """

    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each piece's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)
