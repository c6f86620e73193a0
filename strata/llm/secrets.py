"""Secret detection based on known patterns and incompressible strings in sensitive contexts.

A generated key shares nothing with its context, whereas an identifier such as
``default_session_store`` reuses words from the text or corpus. To tell them apart, the context is
compressed with and without the candidate, using a Zstandard dictionary of the corpus's most common
identifiers. The novelty score is the bytes added by the candidate relative to a random hex key.
"""

import re
from collections.abc import Iterator
from hashlib import shake_128
from string import ascii_letters

import numpy as np
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strata.llm.batches import Columns, map_texts
from strata.llm.texts import Texts
from strata.llm.vocabulary import get_top_words, count_words
from strata.storage.scratch import workspace

MIN_NOVELTY = 0.85
NOVEL = "novel"

# Secret kind -> (regex, minimum length of the last capture group, or of the whole match if none).
SECRET_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}

# Contexts in which a string is likely a credential. Each pattern captures the candidate in group 1.
_SENSITIVE_NAME = (
    r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|signature)"
)
_VALUE = r"[A-Za-z0-9+/_~-]"
SENSITIVE_CONTEXT_PATTERNS = (
    rf"""(?i){_SENSITIVE_NAME}[\w.-]{{0,24}}["'\]]{{0,2}}[ \t]*(?::=|=>|[:=])[ \t]*["'`]?"""
    r"([A-Za-z0-9+/_.=~!@#$%^&*-]{12,})",
    rf"""(?i)\b(?:{_SENSITIVE_NAME}|bearer|basic)(?: is)?[ \t]+["'`]?({_VALUE}{{16,}}"""
    rf"(?:\.{_VALUE}+)*=*)",
    r"://[^\s/:@]{1,64}:([A-Za-z0-9+_.=~!$%^&*-]{12,})@",
    rf"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza){_VALUE}{{16,}})",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/]{16}[A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])",
)

_KIND_ORDER = {kind: index for index, kind in enumerate([*SECRET_PATTERNS, NOVEL])}
_NON_LETTER_BYTES = bytes(byte for byte in range(256) if chr(byte) not in ascii_letters)
_IDENTIFIER_PART = r"^[A-Za-z][a-z]{2,15}$"
_CONTEXT_SIZE = 1024

# Without these, Zstandard would misestimate literal costs and store short blocks uncompressed.
_PREAMBLE = bytes(range(256))
_PADDING = b"\0\1" * 32

# Identifiers and placeholders that code and documentation use in place of real secrets.
_COMMON_IDENTIFIERS = """
    access account admin api application authentication authorization cache changeme client config
    configuration connection credentials current database default development dummy encrypted
    environment example file generate getenv get header here insert internal local manager master
    name options os.environ parameter password path placeholder primary private process.env
    production provider public redacted refresh replace request required response sample secret
    server service session settings storage store string test token username user value
    variable your
""".split()


def build_identifier_dictionary(docs: DataFrame, max_words: int = 4096) -> bytes:
    """Build a compression dictionary from common identifiers and frequent corpus words.

    Takes the ``max_words`` most frequent identifier parts, breaking ties by word. Only short
    alphabetic words qualify, so a widely copied secret cannot suppress its own detection.
    """
    word_counts = count_words(docs, lambda texts: texts.split(_NON_LETTER_BYTES))
    identifier_parts = word_counts.filter(
        col("word").rlike(_IDENTIFIER_PART) & (col("count") > 1)
    )
    with workspace(docs.sparkSession) as scratch:
        top_words = get_top_words(scratch.materialize(identifier_parts), max_words)[
            "word"
        ].to_pylist()
    variants = [
        f"_{w}_ -{w}- .{w}. _{w.upper()}_ {w.title()}" for w in _COMMON_IDENTIFIERS
    ]
    # Put the most common entries last, where dictionary back-references are cheapest.
    return " ".join([*reversed(top_words), *variants]).encode()


def scan_secrets(
    docs: DataFrame, dictionary: bytes, min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``, ``novelty``).

    Offsets are in code points, and secrets are sorted by start, then kind. ``SECRET_PATTERNS``
    matches are reported regardless of novelty. A ``SENSITIVE_CONTEXT_PATTERNS`` match that existing
    spans do not fully cover is reported as ``novel`` if its novelty is at least ``min_novelty``.
    Null and empty texts have no secrets. The output never contains source text.

    Each row is scanned independently and in full, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    broadcast_dict = docs.sparkSession.sparkContext.broadcast(dictionary)

    def scan_batch(texts: Texts) -> Columns:
        zstd_dict = zstandard.ZstdCompressionDict(
            broadcast_dict.value, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(19, zstd_dict, write_content_size=False)
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row, match in _matches(texts, pattern):
                if len(match[match.re.groups]) >= min_length:
                    findings[row].append(
                        (kind, *match.span(), compute_novelty(compressor, match))
                    )

        span_masks: dict[int, np.ndarray] = {}
        for pattern in SENSITIVE_CONTEXT_PATTERNS:
            for row, match in _matches(texts, pattern):
                if row not in span_masks:
                    span_masks[row] = _build_span_mask(len(match.string), findings[row])
                start, end = match.span(1)
                if not span_masks[row][start:end].all():
                    if (novelty := compute_novelty(compressor, match)) >= min_novelty:
                        findings[row].append((NOVEL, start, end, novelty))
                        span_masks[row][start:end] = True
        return [
            [
                sorted(spans, key=lambda s: (s[1], _KIND_ORDER[s[0]]))
                for spans in findings
            ]
        ]

    schema = (
        "secrets array<struct<kind string, start bigint, end bigint, novelty double>>"
    )
    return map_texts(docs, scan_batch, schema)


def compute_novelty(compressor: zstandard.ZstdCompressor, match: re.Match) -> float:
    """Return the novelty score of the match's last group. Random strings score about 1 or higher.

    Copies of the candidate are removed from the context so a repeated secret is still detected.
    """
    text, (start, end) = match.string, match.span(match.re.groups)
    surrounding_text = (
        text[end : end + _CONTEXT_SIZE] + text[max(0, start - _CONTEXT_SIZE) : start]
    )
    candidate = text[start:end].encode()
    context = surrounding_text.encode().replace(candidate, b"")

    def get_compressed_size(content: bytes) -> int:
        # Use a separate block so the candidate cannot affect how the context is compressed.
        stream = compressor.compressobj()
        stream.compress(_PREAMBLE + context)
        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        return len(stream.compress(content + _PADDING) + stream.flush())

    random_key = shake_128().hexdigest(len(candidate))[::2].encode()
    baseline = get_compressed_size(b"")
    return (get_compressed_size(candidate) - baseline) / max(
        get_compressed_size(random_key) - baseline, 1
    )


def _matches(texts: Texts, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index, prefiltering rows with Arrow's linear-time regex."""
    array = texts.arrow()
    matching_rows = np.flatnonzero(pc.match_substring_regex(array, pattern))
    for row, text in zip(
        matching_rows.tolist(),
        Texts.of(array.take(matching_rows)).strings(),
        strict=True,
    ):
        yield from ((row, match) for match in re.finditer(pattern, text, re.ASCII))


def _build_span_mask(length: int, spans: list[tuple]) -> np.ndarray:
    mask = np.zeros(length, bool)
    for _, start, end, _ in spans:
        mask[start:end] = True
    return mask
