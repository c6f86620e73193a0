"""End-to-end tests for the queries and the corpus pipeline on full datasets."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import queries, sql
from strata.storage.scratch import materialize
from tests.compare import rows, values
from tests.llm.corpus import make_documents, collect_ids_and_texts


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.source_mix, sql.SIZES_BY_SOURCE),
        (queries.quality_verdicts, sql.QUALITY_MEASURES),
        (queries.secret_spans, sql.SECRET_COUNTS),
    ],
    ids=["mix", "quality", "secrets"],
)
def test_query_matches_reference_sql(spark, larger_data, query, expected):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{larger_data}/documents.parquet'"
        )
        reference = connection.sql(expected).order("doc_id")
        assert (
            rows(query(spark, larger_data).select(reference.columns))
            == reference.fetchall()
        )


def test_token_digests_and_positions(spark, sample_data, word_bpe):
    tokenizer = Tokenizer.from_file(word_bpe)
    digests = []
    positions = []
    start = 0
    for doc_id, text in sorted(
        collect_ids_and_texts(queries.read_table(spark, sample_data))
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(payload.encode()).hexdigest() for payload in payloads),
            )
        )
        positions.append((doc_id, start, len(ids) + 1))
        start += len(ids) + 1
    assert rows(queries.bpe_round_trip(spark, sample_data)) == digests
    assert rows(queries.token_shards(spark, sample_data).drop("ids_crc32")) == positions


def test_exact_duplicates_share_a_group_and_lines_are_deduplicated(spark, sample_data):
    groups = queries.simhash_groups(spark, sample_data)
    by_text = (
        queries.read_table(spark, sample_data).join(groups, "doc_id").groupBy("text")
    )
    assert set(values(by_text.agg(count_distinct("component_id").alias("n")), "n")) == {
        1
    }
    deduped_texts = values(queries.deduplicated_lines(spark, sample_data), "text")
    lines = [
        line
        for text in deduped_texts
        for line in text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(lines) == len(set(lines)) > 1000


def test_models_generalize_to_held_out_documents(spark, larger_data):
    scores = queries.language_model_scores(spark, larger_data).filter("held_out")
    assert scores.agg(F.sum("score") > F.sum("base_score")).first()[0]
    labels = queries.read_table(spark, larger_data, "labels")
    predictions = (
        queries.toxicity_scores(spark, larger_data)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert predictions.selectExpr("avg(int(predicted = toxic))").first()[0] >= 0.95


def test_each_stage_transforms_data_and_preserves_schema(spark, sample_data, odd):
    docs = queries.read_table(spark, sample_data).unionByName(
        odd, allowMissingColumns=True
    )
    *transform_stages, (_, encode) = corpus_pipeline.STAGES
    input_dtypes = docs.dtypes
    sizes = [docs.agg(count("*"), F.sum(length("text"))).first()]
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sample_data))
        sizes.append(docs.agg(count("*"), F.sum(length("text"))).first())
        assert docs.dtypes == input_dtypes
    raw, filtered, line_deduped, doc_deduped, mixed = sizes
    n_fully_duplicated_docs = 1
    assert raw[0] > filtered[0] == line_deduped[0] + n_fully_duplicated_docs
    assert line_deduped[0] > doc_deduped[0] > 0.75 * raw[0]
    assert line_deduped[1] < filtered[1] and mixed[1] == pytest.approx(
        1.5 * doc_deduped[1], rel=0.2
    )
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert (
        encode(spark, docs, sample_data).filter("n_tokens = size(ids)").count()
        == mixed[0]
    )


def test_pipeline_runs_on_empty_tables(spark, sample_data, tmp_path):
    for name in "documents", "labels":
        empty_df = queries.read_table(spark, sample_data, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_secrets_are_sorted_by_offset_and_only_known_patterns_are_hashed(
    spark, tmp_path
):
    # These credentials are fake.
    text = f"é Bearer q7Zk2VxP9mLw4RtY8uHb3NcE token={'0a' * 16}"
    make_documents(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    known_spans = "assign:34:72,hex:40:72"
    assert rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            0,
            1,
            0,
            1,
            sha256(known_spans.encode()).hexdigest(),
            f"novel:9:33,{known_spans}",
        ),
        (1, 0, 0, 0, sha256().hexdigest(), ""),
    ]
