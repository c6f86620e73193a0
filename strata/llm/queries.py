"""Queries that run each operator with production settings on a dataset's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from strata.llm.bpe import encode_documents
from strata.llm.language_model import score_documents, train_language_model
from strata.llm.lines import find_duplicate_lines
from strata.llm.mixing import plan_mix, assign_round_robin_weights
from strata.llm.quality import score_quality, train_quality_model
from strata.llm.secrets import (
    NOVEL,
    SECRET_PATTERNS,
    build_identifier_dictionary,
    scan_secrets,
)
from strata.llm.simhash import near_duplicate_groups
from strata.llm.token_files import read_documents, write_tokens
from strata.llm.tokenizer import tokenizer_path
from strata.llm.toxicity import score_toxicity, train_toxicity
from strata.sources.dataset import table_path
from strata.storage.files import escape_glob
from strata.storage.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_COPIES = 2


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(spark, folder, name)))


def assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a deterministic fold in ``[0, n_folds)``. Null ids go to fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate words per document for a mix of 150% of the corpus, with at most two copies each."""
    docs = read_table(spark, folder)
    return plan_mix(
        docs, assign_round_robin_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_MAX_COPIES
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-trigram SimHash and near-duplicate group (within three bits)."""
    return near_duplicate_groups(read_table(spark, folder))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write compressed token shards, then read back each document's location and checksum."""
    path = new_scratch_path(spark)
    write_tokens(
        read_table(spark, folder), path, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return read_documents(spark, path, with_ids=False)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with one of seven folds held out, then score every document."""
    docs = read_table(spark, folder)
    is_holdout = assign_fold(7) == 2
    model = train_language_model(docs.filter(~is_holdout))
    return score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and mark its toxic spans, with a fifth of the labels held out."""
    docs = read_table(spark, folder)
    is_holdout = assign_fold(5) == 0
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_holdout)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted", "spans"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass both the rules and the classifier."""
    docs = read_table(spark, folder)
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, folder, "labels"))
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate exact and near-duplicate lines corpus-wide, keeping the first occurrence."""
    return find_duplicate_lines(read_table(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per secret pattern, the matches' digest, and all spans."""
    docs = read_table(spark, folder)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return scan_secrets(docs, build_identifier_dictionary(docs)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_by_kind(*SECRET_PATTERNS, NOVEL)).alias("spans"),
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 of decimal ``ids`` and of ``decoded`` text."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return the digests of both results."""
    encoded_df = encode_documents(
        read_table(spark, folder), tokenizer_path(TOKENIZER_FILE), decode=True
    )
    return encoded_df.select("doc_id", *token_digests())
