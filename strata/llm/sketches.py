"""Bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is the sorted array of the k smallest distinct shingle hashes. These form a uniform,
deterministic sample of the shingles, so sketches can be merged and compared (Broder, "On the
resemblance and containment of documents", 1997). A sketch with fewer than k hashes contains every
shingle hash, and estimates from such sketches are exact.

All sketches passed to a function must have been built with the same ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from strata.functions.columns import evaluate_once, quoted

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the bottom-k sketch of a text's word shingles, splitting on ASCII whitespace.

    A text shorter than ``shingle_words`` is a single shingle. Null and empty texts have no
    shingles and produce an empty array.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch has at least two hashes, and a shingle at least one word"
        )

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle(word_hash: Column, index: Column) -> Column:
            return xxhash64(
                word_hash,
                *[get(word_hashes, index + step) for step in range(1, shingle_words)]
            )

        leading_hashes = F.slice(
            word_hashes, 1, greatest(size(word_hashes) - (shingle_words - 1), lit(1))
        )
        return transform(leading_hashes, hash_shingle)

    words = array_remove(split(coalesce(text, lit("")), r"[\x20\x09-\x0D]"), "")
    return _bottom_k(
        evaluate_once(transform(words, lambda word: xxhash64(word)), hash_shingles), k
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def merge_sketches(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge sketches into one for the union of their shingles, ignoring null sketches.

    The result equals the full text's sketch if its chunks overlap by ``shingle_words - 1`` words.
    """
    return _bottom_k(flatten(array_compact(array(*sketches))), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches for each key, such as a book's chapters or a source's documents.

    Returns the keys and the merged ``column``; null keys are grouped like any other value. For k
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task emits only the k smallest
    hashes per key, so skewed keys are safe.
    """
    hashes = df.select(
        struct(*map(quoted, keys)).alias("key"),
        explode_outer(quoted(column)).alias("hash"),
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    smallest_hashes = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    merged = smallest_hashes.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return merged.select("key.*", col("hashes").alias(column))


def _count_overlap(a: Column, b: Column, k: int) -> tuple[Column, Column, Column]:
    """Count the hashes in ``a``, ``b`` and their intersection, within the range both cover."""
    upper_bounds = [coalesce(get(side, k - 1), lit(_MAX_HASH)) for side in (a, b)]
    count_a, count_b = (
        size(F.filter(side, lambda h: h <= least(*upper_bounds))) for side in (a, b)
    )
    return count_a, count_b, size(array_intersect(a, b))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    count_a, count_b, overlap = _count_overlap(a, b, k)
    return when(a == b, 1.0).otherwise(
        evaluate_once(overlap, lambda n: n / (count_a + count_b - n))
    )


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``a`` that are also in ``b``; 1 if ``a`` is empty.

    Returns null if ``b`` is so much larger that its sketch's range covers no hash of ``a``.
    """
    count_a, _, overlap = _count_overlap(a, b, k)
    return when(array_size(a) == 0, 1.0).otherwise(try_divide(overlap, count_a))


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    covered_fraction = get(hashes, k - 1).cast("double") / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1.0), covered_fraction), array_size(hashes).cast("double")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string of 16 hex digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def sketch_from_hex(hex_string: Column) -> Column:
    """Parse a sketch serialized by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return transform(
        hex_hashes, lambda hex_hash: conv(hex_hash, 16, -10).cast("bigint")
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, the text's ``sketch`` and the estimated ``n_shingles`` for each row.

    Null and empty texts get an empty sketch. Each row is sketched independently and in full,
    including duplicates and rows with a null id. Other columns are ignored, and empty input gives
    empty output.
    """
    sketched = docs.select(
        "doc_id", sketch(col("text"), k, shingle_words).alias("sketch")
    )
    return sketched.withColumn("n_shingles", estimate_distinct_count(col("sketch"), k))
