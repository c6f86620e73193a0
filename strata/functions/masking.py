"""Expressions for masking PII. All of them preserve nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    repeat,
    right,
    sha2,
)


def extract_digits(text: Column) -> Column:
    """Keep only the digits 0-9, so that numbers with different punctuation compare equal."""
    return regexp_replace(text, "[^0-9]+", "")


def mask(text: Column, keep_last: int = 0) -> Column:
    """Replace each character with an asterisk, except for the last ``keep_last``."""
    masked = repeat(lit("*"), length(text) - keep_last)
    return concat(masked, right(text, lit(keep_last))) if keep_last else masked


def salted_hash(value: Column, salt: str = "") -> Column:
    """Return the hex SHA-256 of the salt followed by the value, still usable as a join key."""
    return sha2(concat(lit(salt), value.cast("string")), 256)
