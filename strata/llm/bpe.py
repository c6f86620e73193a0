"""Byte-level BPE encoding and decoding, with texts split at forced token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Such a pair is a
guaranteed token boundary, as are the pre-tokenizer's splits. Fragments between boundaries are
independent, so merges are vectorized across a whole batch and the results concatenated.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strata.llm.batches import Columns, map_batches, map_texts
from strata.llm.texts import Texts, sizes_to_offsets, sum_segments
from strata.llm.tokenizer import CHAR_TO_BYTE, BYTE_TO_CHAR, Encoder, build_id_lists

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_MAX_VECTORIZED_LENGTH = 64
_IDS_PER_SLICE = 1 << 20
_MERGED_SENTINEL = -1


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, using the tokenizer at ``tokenizer_path``.

    If ``decode`` is set, also decode the IDs into a ``decoded`` column. Both match the output of
    the ``tokenizers`` library with no special tokens added or skipped. Null and empty texts
    produce no IDs and decode to the empty string.

    Every row is encoded independently and without truncation, including duplicates and rows with
    a null ``doc_id``. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        BpeTokenizer(tokenizer_path)
    )

    def encode_batch(texts: Texts) -> Columns:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)] if decode else [ids]

    return map_texts(docs, encode_batch, "ids array<int>" + ", decoded string" * decode)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, skipping null and unknown IDs."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(
        BpeTokenizer(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows_per_slice = max(
                1, len(batch) * _IDS_PER_SLICE // (len(batch["ids"].values) + 1)
            )
            for start in range(0, len(batch), rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                yield [rows["doc_id"], tokenizer_bc.value.decode(rows["ids"])]

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batches, "doc_id bigint, text string"
    )


class BpeTokenizer(Encoder):
    """BPE tokenizer that uses ``tokenizers`` only for normalization and pre-tokenization."""

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(self.definition)
        model = config["model"]
        decoder = config["decoder"]
        if (
            model["type"] != "BPE"
            or [step["type"] for step in self.splits[-1:]] != ["ByteLevel"]
            or (decoder and decoder["type"] != "ByteLevel")
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                t[option]
                for t in self.added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in self.added_tokens}
        self.merges = MergeRules(vocabulary, model["merges"])
        self.byte_ids = np.array(
            [
                [vocabulary[BYTE_TO_CHAR[b] + end] for b in range(256)]
                for end in ("", suffix)
            ],
            np.int32,
        )

        data, offsets = _to_bytes([token.removesuffix(suffix) for token in vocabulary])
        interior_indices = np.delete(np.arange(len(data) + 1), offsets)
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[interior_indices - 1], data[interior_indices]] = True

        # Without a decoder, the library joins the raw token strings with spaces.
        self.separator = b"" if decoder else b" "
        id_to_token = {
            n: _to_bytes([t])[0].tobytes() if decoder else t
            for t, n in vocabulary.items()
        }
        id_to_token |= {token_id: token for token, token_id in self.special.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _encode(self, texts: list[str]) -> pa.LargeListArray:
        pieces, text_offsets, special_ids = self._split(texts)
        data, offsets = _to_bytes(pieces)
        is_piece_end = np.zeros(len(data), np.uint8)
        is_piece_end[offsets[1:] - 1] = 1
        symbols = self.byte_ids[is_piece_end, data]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())

        self.merges.apply(symbols, np.union1d(offsets, self.forced_boundaries(data)))
        is_token = symbols != _MERGED_SENTINEL
        return build_id_lists(
            symbols[is_token],
            sizes_to_offsets(sum_segments(is_token, offsets[text_offsets])),
        )

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no token can span."""
        return np.flatnonzero(~self.joinable[data[:-1], data[1:]]) + 1

    def _split(self, texts: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Return pre-tokenized pieces, per-text offsets, and special token IDs by piece index."""
        normalizer = self.library.normalizer
        split = self.library.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str
        pieces, offsets, special_ids = [], [0], {}
        for text in texts:
            pieces += (plain_pieces := self.plain_pieces(text))
            for part in () if plain_pieces else self._special_pattern.split(text):
                if part in self.special:
                    special_ids[len(pieces)] = self.special[part]
                    pieces.append("?")
                else:
                    pieces += [piece for piece, _ in split(normalize(part))]
            offsets.append(len(pieces))
        return pieces, offsets, special_ids

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        tokens = self.tokens.take(pa.array(flat_ids, mask=out_of_range))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = sizes_to_offsets(sum_segments(is_known, offsets))
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), self.separator
        )
        return (
            joined
            if self.separator
            else pa.array(Texts.of(joined).strings(), pa.string())
        )


def _to_bytes(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert byte-level ``pieces`` to a flat array of raw bytes and per-piece offsets."""
    char_codes = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
    return CHAR_TO_BYTE[char_codes], sizes_to_offsets(
        np.fromiter(map(len, pieces), np.int64, len(pieces))
    )


class MergeRules:
    """BPE merge rules, applied to each fragment lowest rank first, then left to right."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        self.results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self.never = len(pairs)
        self.keys, self.ranks = np.unique([*keys, 2**63 - 1], return_index=True)

    def apply(self, symbols: np.ndarray, boundaries: np.ndarray) -> None:
        """Merge within each fragment in place, setting vacated slots to ``_MERGED_SENTINEL``."""
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        is_long = sizes > _MAX_VECTORIZED_LENGTH
        self._in_lockstep(symbols, starts[~is_long], sizes[~is_long])
        for start, size in zip(starts[is_long], sizes[is_long], strict=True):
            symbols[start : start + size] = self._by_heap(
                symbols[start : start + size].tolist()
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self.keys, keys)
        return np.where(self.keys[idx] == keys, self.ranks[idx], self.never).astype(
            np.int32
        )

    def _in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge short fragments as rows of a matrix, longest first.

        Each pass applies one merge per row, then batches those rows with the next shorter fragments.
        """
        max_width = int(sizes.max(initial=1))
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        row_starts = starts[:0]
        for width in range(max_width, 1, -1):
            new_indices = starts[sizes == width, None] + np.arange(width)
            new_rows = symbols[new_indices]
            symbols[new_indices] = _MERGED_SENTINEL
            rows = np.vstack([rows, new_rows])
            row_starts = np.r_[row_starts, new_indices[:, 0]]
            ranks = np.vstack([ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks < self.never
            symbols[row_starts[~can_merge, None] + np.arange(width)] = rows[~can_merge]
            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            merge_pos = merge_pos[can_merge]
            min_ranks = min_ranks[can_merge]
            row_starts = row_starts[can_merge]
            rows = rows[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 2)
            rows[np.arange(len(merge_pos)), merge_pos] = self.results[min_ranks]
            for pair in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair >= 0) & (pair < width - 2))
                ranks[row, pair[row]] = self._rank(
                    rows[row, pair[row]], rows[row, pair[row] + 1]
                )
        symbols[row_starts] = rows[:, 0]

    @cached_property
    def _rank_of_key(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))

    def _by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long fragment in O(n log n) using a heap and a linked list."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or next_pos[pos] == end:
                return self.never
            return self._rank_of_key.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], self.never
            )

        heapify(heap := [(rank_at(pos), pos) for pos in range(end)])
        while heap[0][0] < self.never:
            rank, pos = heappop(heap)
            if rank == rank_at(pos):
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self.results[rank]),
                    _MERGED_SENTINEL,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heappush(heap, (rank_at(pos), pos))
                heappush(heap, (rank_at(prev_pos[pos]), prev_pos[pos]))
        return symbols
