"""Tests for array-backed text batches and batch slicing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from strata.llm.batches import map_texts, iter_text_slices
from strata.llm.hamming import compute_majority_bits
from strata.llm.texts import sizes_to_offsets
from tests.llm.corpus import make_text_batch, split_words

TEXTS = st.lists(st.none() | st.text("ab é😀\n\x00", max_size=20), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_ngrams_respect_text_boundaries(texts):
    words = make_text_batch(*texts).split()
    encoded_texts = [(text or "").encode() for text in texts]
    assert words.strings() == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.hashes().tolist() == [
        make_text_batch(word).hashes()[0] for word in words.strings()
    ]
    ngrams = [
        int.from_bytes(text[i : i + 5], "little")
        for text in encoded_texts
        for i in range(len(text))
    ]
    assert make_text_batch(*texts).grams(5).tolist() == ngrams


def test_slicing_does_not_split_texts():
    texts = ["a" * 7, None, "b" * 50, "", "c", "d" * 9]
    slices = [
        batch.strings()
        for _, batch in iter_text_slices([pa.record_batch({"text": texts})], 10)
    ]
    assert len(slices) > 2
    assert sum(slices, []) == [text or "" for text in texts]


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xff").cast("string"))
    )
    assert (
        map_texts(invalid_df, lambda texts: [texts.arrow()], "seen string").first().seen
        == "a�"
    )


def test_majority_bits_require_strict_majority():
    offsets = sizes_to_offsets([0, 1, 2, 255, 256, 0, 1000, 0])
    hashes = np.random.default_rng(0).integers(0, 2**64, offsets[-1], np.uint64)
    expected = [
        sum(1 << bit for bit in range(64) if 2 * (group >> bit & 1).sum() > len(group))
        for group in np.split(hashes, offsets[1:-1])
    ]
    assert compute_majority_bits(hashes, offsets).view(np.uint64).tolist() == expected
