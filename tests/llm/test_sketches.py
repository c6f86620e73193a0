"""Test bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from strata.llm import sketches
from strata.llm.sketches import sketch
from strata.session import create_local_dataframe
from tests.compare import plan, rows
from tests.llm.corpus import collect_ids_and_texts, generate_prose, split_words


def shingles_of(text):
    words = split_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def compare_sketches(spark, a, b):
    pair = create_local_dataframe(spark, [(a, b)], "a string, b string")
    pair = pair.select(sketch(pair.a).alias("a"), sketch(pair.b).alias("b"))
    return pair.select(sketches.resemblance(*pair), sketches.containment(*pair)).first()


@pytest.mark.parametrize(("size", "error"), [(40, 0), (4000, 0.12)])
def test_resemblance_and_containment(spark, size, error):
    words = generate_prose(1, 3 * size).split()
    texts = " ".join(words[: 2 * size]), "\n".join(words[size // 2 :])
    a, b = map(shingles_of, texts)
    expected = len(a & b) / len(a | b), len(a & b) / len(a)
    assert tuple(compare_sketches(spark, *texts)) == pytest.approx(expected, abs=error)


def test_empty_texts_resemble_only_other_empty_texts(spark):
    assert compare_sketches(spark, None, " ") == (1, 1)
    assert compare_sketches(spark, "", "a") == (0, 1)
    assert compare_sketches(spark, "a b", "b a") == (0, 0)


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = generate_prose(1, 900).split()
    texts = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    chunks = create_local_dataframe(
        spark, [*((None, t) for t in texts), (1, None)], "hash int, text string"
    )
    merged = sketches.merge_sketches_by_key(
        chunks.withColumn("sketch", sketch(chunks.text)), ["hash"]
    )
    merge_expr = sketches.merge_sketches(
        *[sketch(lit(text)) for text in texts], lit(None)
    )
    full_sketch, rowwise_sketch = (
        spark.range(1).select(sketch(lit(" ".join(words))), merge_expr).first()
    )
    assert (
        rows(merged) == [(None, full_sketch), (1, [])] and rowwise_sketch == full_sketch
    )
    assert "WindowGroupLimit" in plan(merged)


def test_edge_case_rows_are_sketched_without_python_udfs(odd, nothing):
    sketched = sketches.fingerprint_documents(odd.repartition(1))
    assert "Python" not in plan(sketched) and "Arrow" not in plan(sketched)
    round_trip_expr = sketches.sketch_from_hex(sketches.sketch_to_hex(col("sketch")))
    result = (
        sketches.fingerprint_documents(odd)
        .withColumn("again", round_trip_expr)
        .collect()
    )
    for row, (doc_id, text) in zip(result, collect_ids_and_texts(odd), strict=True):
        count = len(shingles_of(text))
        assert (row.doc_id, row.again) == (doc_id, row.sketch)
        assert row.n_shingles == (
            count if count < 128 else pytest.approx(count, rel=0.25)
        )
    assert sketches.fingerprint_documents(nothing).isEmpty()
