"""Tokenizer files, and encoding that spares itself the words it has seen before."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strata.errors import MissingInput
from strata.llm.texts import Texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_BYTES = 96 << 20
_CACHE_SLOT_BITS = 23

# Byte-level vocabularies write these bytes as themselves, and the others as U+0100 and onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = np.r_[np.arange(256), np.setdiff1d(np.arange(256), _PRINTABLE)].astype(
    np.uint8
)
BYTE_TO_CHAR = {int(byte): chr(letter) for letter, byte in enumerate(CHAR_TO_BYTE)}

# The steps of the usual word-end tokenizer. They drop white space and never look across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Those steps only lower the case of such a word and part its letters from its punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&)*,.:;?]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise MissingInput(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def build_id_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(bounds, ids.astype(np.int32, copy=False))


class Encoder:
    """Token ids as the ``tokenizers`` library gives them: nothing added, cut off or padded.

    The file is read where this is made, so executors need no copy. Broadcast it, and each worker
    keeps the ids of a bounded number of words from task to task.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        parts = json.loads(self.definition)
        self.normalizers = _get_pipeline_steps(parts["normalizer"], "normalizers")
        self.splits = _get_pipeline_steps(parts["pre_tokenizer"], "pretokenizers")
        self.added_tokens = parts["added_tokens"]

    @cached_property
    def library(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def is_wordwise(self) -> bool:
        """Whether the ids of a text are certain to be the ids of its words in a row."""
        return self.normalizers + self.splits == _WORD_LEVEL_STEPS and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in self.added_tokens
        )

    def plain_pieces(self, text: str) -> list[str]:
        """The normalised, byte-level pieces of an ordinary word; none for any other text."""
        if not (self.is_wordwise and (match := _PLAIN_WORD.fullmatch(text))):
            return []
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_TO_CHAR)
        return [letters, match[2]] if match[2] else [letters]

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory()

    def encode(self, texts: Texts) -> pa.LargeListArray:
        if not self.is_wordwise:
            return self._encode(texts.strings())
        words = texts.split()
        different, places = words.distinct()
        ids = Texts.of(self._memory.recall(different, self._encode).take(places))
        return build_id_lists(
            np.frombuffer(ids.raw, np.int32), ids.offsets[words.bounds] // 4
        )

    def _encode(self, texts: list[str]) -> pa.LargeListArray:
        merge = self.library.model.tokenize
        encode = self.library.encode_batch_fast
        ids = [
            (
                [token.id for piece in pieces for token in merge(piece)]
                if (pieces := self.plain_pieces(text))
                else encode([text], add_special_tokens=False)[0].ids
            )
            for text in texts
        ]
        return pa.array(ids, pa.large_list(pa.int32()))


class _WordMemory:
    """The ids of the words met so far, in a fixed number of bytes. The common ones come first.

    Entries alternate between a word and its ids, and a hash table points to the words.
    """

    def __init__(self):
        self._slots = np.zeros(1 << _CACHE_SLOT_BITS, np.int32)
        self._data = np.zeros(_CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(len(self._slots), np.int32)
        self._entries = 2

    def recall(self, words: Texts, encode: Callable[[list[str]], pa.Array]) -> pa.Array:
        """The ids of each of these different words as bytes, from memory or else by ``encode``."""
        slots = (words.hashes() >> (64 - _CACHE_SLOT_BITS)).view(np.int64)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._entries, buffers)
        at = self._slots[slots]
        wanted = words.arrow(pa.large_binary())
        is_new = pc.not_equal(entries.take(at), wanted)

        new_words = wanted.filter(is_new)
        encoded = encode(Texts.of(new_words).strings())
        packed = Texts(
            encoded.values.to_numpy().tobytes(), 4 * encoded.offsets.to_numpy()
        )
        new_ids = packed.arrow(pa.large_binary())
        self._remember(slots[np.flatnonzero(is_new)], new_words, new_ids)
        return pc.replace_with_mask(
            entries.take(at + 1).cast(pa.large_binary()), is_new, new_ids
        )

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        alternating = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        added = Texts.of(pa.concat_arrays([words, ids]).take(alternating))
        first = self._entries
        start = int(self._offsets[self._entries])
        if start + len(added.raw) <= len(self._data) and first + len(added) < len(
            self._offsets
        ):
            self._data[start : start + len(added.raw)] = added.data
            self._offsets[first : first + len(added) + 1] = start + added.offsets
            self._entries += len(added)
            self._slots[slots] = first + 2 * np.arange(len(words))


def _get_pipeline_steps(part: dict | None, members: str) -> list[dict]:
    return part.get(members, [part]) if part else []
