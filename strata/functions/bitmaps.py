"""Bitmap encoding of integer sets, so that 64 neighbouring ids are shuffled as a single row.

Counts are exact for any ids. Sparse ids just take one row each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    shiftright,
)


def word_index(key: str) -> Column:
    """Return the index of the 64-bit word that contains the id."""
    return shiftright(col(key).cast("bigint"), 6)


def bit_mask(key: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    bit_position = col(key).cast("bigint").bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)


def has_duplicates(df: DataFrame, key: str) -> bool:
    """Return whether any two rows share a key, treating nulls as equal."""
    distinct_count = coalesce(bit_count(bit_or(bit_mask(key))), lit(1))
    words = df.groupBy(word_index(key)).agg(
        (count("*") > distinct_count).alias("repeats")
    )
    return words.filter("repeats").count() > 0
