"""Store a corpus as a single stream of token ids in Re-Pair-compressed shards.

``<path>/shards`` is a Parquet table with one row per shard: the serialized grammar, plus each
document's id and token count. Each task writes one ``part``, a range partition of document ids,
with offsets relative to that partition. ``<path>/parts`` is written last and records each
partition's start offset in the stream.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from strata.llm.batches import SLICE_BYTES, Columns, map_batches, iter_text_slices
from strata.llm.repair import Grammar, compress
from strata.llm.texts import sizes_to_offsets
from strata.llm.tokenizer import Encoder, build_id_lists
from strata.session import create_local_dataframe
from strata.storage.files import escape_glob

_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "grammar binary"
)
_PART_SCHEMA = "part int, part_start bigint"

# Rows are large and already compressed. Small row groups keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    shard_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new ``path`` in document id order.

    A shard holds whole documents totaling about ``shard_bytes`` of text, or one longer document.
    Null and empty texts encode to just ``end_id``. Null ids sort last, ties are broken by text
    hash, and duplicate rows are preserved.

    Other columns are ignored, and empty input gives an empty stream.
    """
    if not 0 <= end_id < 1 << 24:
        raise ValueError("the end id must be from 0 to 2**24 - 1")
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(Encoder(tokenizer))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for rows, texts in iter_text_slices(batches, shard_bytes):
            encoded = broadcast_encoder.value.encode(texts)
            bounds = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id)
            doc_ids = pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"])
            doc_tokens = np.diff(bounds) + 1
            grammar = compress(ids).to_bytes()
            yield [
                rows["part"][:1],
                [offset],
                [len(ids)],
                doc_ids,
                [doc_tokens],
                [grammar],
            ]
            offset += len(ids)

    # The source partition id only breaks ties, which spreads duplicate rows across partitions.
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    sorted_docs = (
        docs.select("doc_id", "text", xxhash64("text").alias("content"))
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    shards = map_batches(sorted_docs, encode_shards, _SHARD_SCHEMA)
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    part_sizes = sorted(
        _read_table(spark, path, "shards", _SHARD_SCHEMA)
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_starts = accumulate((size for _, size in part_sizes), initial=0)
    parts = create_local_dataframe(
        spark, zip((part for part, _ in part_sizes), part_starts), _PART_SCHEMA
    )
    parts.coalesce(1).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and, optionally, ``ids``.

    ``ids_crc32`` is the checksum of the decoded ids as little-endian 32-bit integers.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            ids = (
                Grammar.from_bytes(shard["grammar"]).expand().astype("<u4", copy=False)
            )
            bounds = sizes_to_offsets(shard["doc_tokens"])
            checksums = [
                crc32(ids[start:stop]) for start, stop in pairwise(bounds.tolist())
            ]
            columns = [
                shard["doc_ids"],
                shard["start"] + bounds[:-1],
                np.diff(bounds),
                checksums,
            ]
            yield [*columns, build_id_lists(ids, bounds)] if with_ids else columns

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(
        _read_shards(spark, path),
        decode_documents,
        schema + ", ids array<int>" * with_ids,
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)``, returning ``start`` and ``ids`` for each shard.

    Only the grammar rules that cover the range are expanded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            slice_start = max(start, shard["start"])
            grammar = Grammar.from_bytes(shard["grammar"])
            ids = grammar.expand(slice_start - shard["start"], stop - shard["start"])
            yield [[slice_start], build_id_lists(ids, sizes_to_offsets([len(ids)]))]

    end = least(col("start") + col("n_tokens"), lit(stop))
    overlapping_shards = _read_shards(spark, path).filter(
        greatest("start", lit(start)) < end
    )
    schema = "start bigint, ids array<int>"
    return map_batches(
        overlapping_shards.select("start", "grammar"), decode_range, schema
    )


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(f"{path}/{table}"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their global ``start`` offset. The broadcast table has one row per file."""
    parts = broadcast(_read_table(spark, path, "parts", _PART_SCHEMA))
    shards = _read_table(spark, path, "shards", _SHARD_SCHEMA).join(parts, "part")
    return shards.withColumn("start", col("part_start") + col("offset"))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
