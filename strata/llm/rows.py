"""Row keys for joining results computed on a narrow table back to the source documents.

``doc_id`` alone is not a reliable join key because it may be null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from strata.functions.columns import quoted

_MAX_ID = 2**63 - 1


def row_key(docs: DataFrame) -> Column:
    """Build a ``key`` shared only by equal rows, ordered by id (nulls last), then content hash."""
    non_text_cols = [quoted(name) for name in docs.columns if name != "text"]
    content_hash = xxhash64(
        "text", col("text").isNull(), to_json(struct(*non_text_cols))
    )
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return struct(sort_id.alias("id"), content_hash.alias("content")).alias("key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each ``key`` with its full ``row`` as a struct to avoid column name collisions."""
    return docs.select(row_key(docs), struct(*map(quoted, docs.columns)).alias("row"))
