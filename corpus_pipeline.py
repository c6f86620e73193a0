"""Pipeline that turns raw documents into a tokenized training mix.

Each intermediate stage is checkpointed as Parquet in the shared checkpoint directory, so losing an
executor only recomputes work from one stage. All stages handle nulls in any column, empty and very
long texts, duplicate rows and empty tables. All but the last pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from strata.llm import queries
from strata.llm.bpe import encode_documents
from strata.llm.lines import drop_duplicate_lines
from strata.llm.mixing import mix_documents, assign_round_robin_weights
from strata.llm.simhash import drop_near_duplicates
from strata.llm.tokenizer import tokenizer_path
from strata.llm.toxicity import drop_toxic, train_toxicity
from strata.storage.scratch import materialize_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop toxic ones. Keeps null and empty texts."""
    training_data = queries.read_table(spark, sf_dir), queries.read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, train_toxicity(*training_data))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is kept even if all of its lines are removed. Identical rows are deduplicated.
    """
    deduped = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, with at most two copies per row. Drops empty texts."""
    weights = assign_round_robin_weights(docs, queries.MIX_WEIGHTS)
    return mix_documents(docs, weights, queries.MIX_SHARE, queries.MIX_MAX_COPIES)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids``, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    encoded = encode_documents(
        docs, tokenizer_path(queries.TOKENIZER_FILE), decode=True
    )
    return encoded.select("doc_id", *queries.token_digests(), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of the dataset in ``sf_dir``."""
    *upstream, (_, final_stage) = STAGES
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in upstream
    ]
    return final_stage(
        spark, materialize_steps(queries.read_table(spark, sf_dir), steps), sf_dir
    )
