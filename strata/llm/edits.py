"""Edit similarity that, unlike Spark's ``levenshtein``, is fast for long near-duplicates."""

from collections.abc import Iterator
from itertools import accumulate, compress, count
from operator import ne

import numpy as np

# (length, stride) of the anchor substrings that are searched for in the other text.
_FINE_ANCHORS, _COARSE_ANCHORS = (8, 8), (24, 256)
_MAX_FINE_MATCH_LENGTH = 4096
_MIN_SEARCH_WINDOW = 32
# Unrelated texts share about half their characters, so this many per edit suffice to reject them.
_PROBE_CHARS_PER_EDIT = 2.25
# Building bitmasks one character at a time is quadratic in the text length.
_MAX_CHARWISE_LENGTH = 1024


def are_similar(a: str, b: str, min_similarity: float) -> bool:
    """Return whether 1 - edit distance / longer string length is at least ``min_similarity``.

    Cheap distance bounds decide most pairs; the rest fall back to the exact distance.
    """
    max_length = max(len(a), len(b))
    max_edits = (1 - min_similarity) * max_length + 1e-9
    if abs(len(a) - len(b)) > max_edits:
        return False
    is_short = max_length <= _MAX_FINE_MATCH_LENGTH
    gaps = list(_find_gaps(a, b, *(_FINE_ANCHORS if is_short else _COARSE_ANCHORS)))
    gap_widths = [max(map(len, gap)) for gap in gaps]
    excess_edits = sum(gap_widths) - max_edits
    if excess_edits <= 0:
        return True
    # With optimal alignment, narrow gaps usually fit the edit budget and wide ones usually do not.
    has_wide_gaps = (sum(gap_widths) if is_short else max(gap_widths)) > 2 * max_edits
    if not has_wide_gaps and _gaps_save_edits(gaps, excess_edits):
        return True
    a, b = _strip_common_affixes(a, b)
    if not is_short and _prefixes_exceed_distance(a, b, max_edits):
        return False
    if max(len(a), len(b)) - _common_letters(a, b) > max_edits:
        return False
    return (has_wide_gaps and _gaps_save_edits(gaps, excess_edits)) or edit_distance(
        a, b
    ) <= max_edits


def _prefixes_exceed_distance(a: str, b: str, max_edits: float) -> bool:
    """Return whether the prefixes alone prove that the edit distance exceeds ``max_edits``."""
    prefix_length = min(int(_PROBE_CHARS_PER_EDIT * max_edits), len(a), len(b))
    return (
        prefix_length - _common_letters(a[:prefix_length], b[:prefix_length])
        > max_edits
    )


def _gaps_save_edits(gaps: list[tuple[str, str]], min_savings: float) -> bool:
    """Return whether aligning the gaps saves at least ``min_savings`` edits over replacing them."""
    savings = (max(map(len, gap)) - edit_distance(*gap) for gap in gaps)
    return any(total >= min_savings for total in accumulate(savings))


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        prefix_length = next(compress(count(), map(ne, a, b)), min(len(a), len(b)))
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b


def _find_gaps(
    a: str, b: str, anchor_length: int, stride: int
) -> Iterator[tuple[str, str]]:
    """Yield the unmatched substring pairs between shared anchors. Editing them turns a into b."""
    cursor_a = cursor_b = 0
    for pos in range(0, len(a) - anchor_length + 1, stride):
        anchor = a[pos : pos + anchor_length]
        match_pos = cursor_b + pos - cursor_a
        if not b.startswith(anchor, match_pos):
            match_pos = b.find(
                anchor,
                cursor_b,
                match_pos + pos - cursor_a + anchor_length + _MIN_SEARCH_WINDOW,
            )
        if match_pos >= 0:
            if a[cursor_a:pos] != b[cursor_b:match_pos]:
                yield a[cursor_a:pos], b[cursor_b:match_pos]
            cursor_a = pos + anchor_length
            cursor_b = match_pos + anchor_length
    yield a[cursor_a:], b[cursor_b:]


def _build_char_bitmasks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``text``."""
    if len(text) > _MAX_CHARWISE_LENGTH:
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        return {
            char: int.from_bytes(
                np.packbits(code_points == ord(char), bitorder="little"), "little"
            )
            for char in set(text)
        }
    bitmasks: dict[str, int] = {}
    for pos, char in enumerate(text):
        bitmasks[char] = bitmasks.get(char, 0) | 1 << pos
    return bitmasks


def _common_letters(a: str, b: str) -> int:
    """Return the longest common subsequence length. Each character outside it needs an edit."""
    bitmasks = _build_char_bitmasks(a)
    unmatched = column_mask = (1 << len(a)) - 1
    for char in b:
        matches = unmatched & bitmasks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched ^ matches)
    return len(a) - (unmatched & column_mask).bit_count()


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    a, b = _strip_common_affixes(a, b)
    bitmasks = _build_char_bitmasks(a)
    vert_plus = column_mask = (1 << len(a)) - 1
    vert_minus = 0
    for char in b:
        matches = bitmasks.get(char, 0) | vert_minus
        diag_zero = (((matches & vert_plus) + vert_plus) ^ vert_plus) | matches
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | 1
        vert_plus = (
            (diag_zero & vert_plus) << 1 | ~(diag_zero | horiz_plus)
        ) & column_mask
        vert_minus = diag_zero & horiz_plus & column_mask
    return len(b) + vert_plus.bit_count() - vert_minus.bit_count()
