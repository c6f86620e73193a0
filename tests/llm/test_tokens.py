"""Tests for BPE parity with the tokenizers library and token file round trips."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from strata.llm.bpe import BpeTokenizer, decode_documents, encode_documents
from strata.llm.repair import Grammar, compress
from strata.llm.token_files import read_documents, read_range, write_tokens
from strata.llm.tokenizer import Encoder, tokenizer_path
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    collect_ids_and_texts,
    generate_prose,
)

FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", " ", "'s", "Ünï", "ab" * 40, "!!", "́", "ÿß×"]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = tokenizer_path(request.param)
    return Tokenizer.from_file(path), Encoder(path), BpeTokenizer(path)


def assert_matches_reference_tokenizer(tokenizers, texts):
    reference, caching_encoder, bpe = tokenizers
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = bpe.encode(make_text_batch(*texts))
    assert (
        ids.to_pylist()
        == caching_encoder.encode(make_text_batch(*texts)).to_pylist()
        == expected
    )
    assert bpe.decode(ids).cast(pa.string()).to_pylist() == reference.decode_batch(
        expected, False
    )


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.text(max_size=8) | FRAGMENTS, max_size=8).map("".join), max_size=4
    )
)
def test_bpe_matches_reference_on_arbitrary_text(tokenizers, texts):
    assert_matches_reference_tokenizer(tokenizers, texts)


def test_bpe_matches_reference_on_edge_cases_long_words_and_latin_1(tokenizers):
    latin_text = " ".join(
        f"a{chr(code)} {chr(code)}b{chr(code)}" for code in range(0x250)
    )
    assert_matches_reference_tokenizer(
        tokenizers,
        [*EDGE_CASE_TEXTS, latin_text, generate_prose(3, 9000).replace(" ", "")],
    )


def test_forced_boundaries_surround_unmergeable_byte(tokenizers):
    bpe = tokenizers[2]
    assert bpe.forced_boundaries(np.frombuffer(b"the\x01the", np.uint8)).tolist() == [
        3,
        4,
    ]


def test_documents_are_encoded_and_decoded(spark, odd, nothing, word_bpe):
    reference = Tokenizer.from_file(word_bpe)
    encoded_df = encode_documents(odd, word_bpe)
    expected = [
        (doc_id, reference.encode(text or "").ids)
        for doc_id, text in collect_ids_and_texts(odd)
    ]
    assert [tuple(row) for row in encoded_df.collect()] == expected
    expected_texts = [
        (doc_id, reference.decode(ids, False)) for doc_id, ids in expected
    ]
    assert (
        collect_ids_and_texts(decode_documents(encoded_df, word_bpe)) == expected_texts
    )
    assert decode_documents(encode_documents(nothing, word_bpe), word_bpe).isEmpty()

    invalid_ids_df = spark.sql(
        "VALUES (1L, array(0, NULL, -5, 999999, 1)), (2L, NULL) t(doc_id, ids)"
    )
    assert rows(decode_documents(invalid_ids_df, word_bpe)) == [(1, '! "'), (2, "")]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=9), max_size=9), st.data())
def test_grammar_expands_any_range_to_original_ids(phrases, data):
    ids = np.array([symbol for phrase in phrases for symbol in phrase * 7], np.int32)
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_repetitive_input_compresses_to_small_grammar():
    phrase = np.random.default_rng(0).integers(0, 50_000, 100)
    assert len(compress(np.tile(phrase, 1000)).to_bytes()) < 1000
    assert len(compress(np.ones(100_000, int)).rules) < 20


def test_repeated_passage_is_compressed_in_mostly_unique_input():
    unique_ids = np.arange(1000, 100_000)
    passage = np.arange(500)
    ids = np.concatenate([np.r_[part, passage] for part in np.split(unique_ids, 3)])
    grammar = compress(ids)
    assert len(grammar.sequence) == len(unique_ids) + 3
    assert grammar.expand().tolist() == ids.tolist()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=30, max_size=300))
def test_pairs_occur_at_most_twice_after_compression(ids):
    text = "".join(map(chr, compress(np.array(ids)).sequence))
    assert all(text.count(text[i : i + 2]) < 3 for i in range(len(text) - 1))


def test_token_files_store_stream_in_doc_id_order(
    spark, odd, word_bpe, tmp_path, fixed_partitions
):
    path = f"{tmp_path}/[tokens]"
    reference = Tokenizer.from_file(word_bpe)
    write_tokens(odd.repartition(3), path, word_bpe, end_id=1, shard_bytes=100)
    stored_rows = read_documents(spark, path).sort("start").collect()
    stream = []
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (len(stream), len(row.ids))
        assert row.ids_crc32 == crc32(np.array(row.ids, "<u4"))
        stream += row.ids
    expected = [
        (doc_id, *reference.encode(text or "").ids, 1)
        for doc_id, text in collect_ids_and_texts(odd)
    ]
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(expected)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]

    for start, stop in (0, 1), (7, 7), (5, 2000), (len(stream) - 300, len(stream) + 9):
        chunks = rows(read_range(spark, path, start, stop))
        assert [token for _, chunk in chunks for token in chunk] == stream[start:stop]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(odd, path, word_bpe, end_id=1)


def test_empty_input_writes_empty_stream(spark, nothing, word_bpe, tmp_path):
    write_tokens(nothing, str(tmp_path), word_bpe, end_id=1)
    assert read_documents(spark, str(tmp_path)).isEmpty()
