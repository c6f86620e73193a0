"""Small synthetic corpora and helpers for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from strata.llm.texts import Texts
from strata.session import create_local_dataframe

_SYLLABLES = "ba ce di fo gu la mé ni ro sa te vi ün zo ka pe".split()

# Column names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = "key row size score fingerprint count copies rank removed ids weight a.b _slot".split()


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_text_batch(*texts: str | None) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "Two WORDS",
    "\n\nline\r\nline\r\n\n",
    "ÀÉÎ İstanbul ΟΔΟΣ ǅ ẞ é J̌ ﬁ K",
    "no break em\u0085next\x1cfile\x00nul​zero﻿",
    "日本語のテキスト 😀👩‍👩‍👧 𝒳 ١٢٣ \U000e0041",
    "it's we'LL 'tis ''s 12,345.6 a--b <|endoftext|>x <|ENDOFTEXT|> </w> #*$%&|<>",
    "x" * 3001,
    "again and " * 300,
    generate_prose(1, 40),
    generate_prose(1, 40),
    generate_prose(2, 30_000),
]


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a multi-partition documents DataFrame with three sources, one of them null."""
    ids = range(len(texts)) if ids is None else ids
    records = [
        (
            doc_id,
            text,
            None,
            ("web", "books", None)[(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_local_dataframe(spark, records, schema)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case texts and clashing column names.

    Also includes null, duplicate and extreme IDs, and one fully duplicated row.
    """
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 3, 50, 50, -(2**63), 2**63 - 1]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 20) for seed in (3, 4, 5, 6, 6, 7, 8)),
    ]
    extra_columns = {name: lit(name) for name in CLASHING_COLUMNS} | {
        "tags": create_map(lit(1), lit(2))
    }
    return make_documents(spark, texts, ids).withColumns(extra_columns)


def collect_ids_and_texts(docs: DataFrame) -> list[tuple]:
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
