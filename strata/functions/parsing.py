"""Parse strings into typed values without failing the job on malformed input.

Spark's casts accept formats that sources are not allowed to send ("1e3", "NaN", "2026-7", "12d"),
so strings are validated against the target type's pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted formats by type: integers, plain decimals, yyyy-MM-dd [HH:mm:ss].
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?[0-9]+"),
    (FractionalType, r"[+-]?[0-9]+(?:\.[0-9]+)?"),
    (DateType, _DATE_PATTERN),
    ((TimestampType, TimestampNTZType), _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"),
)


def parse(text: Column, target: DataType, *, decimal_comma: bool = False) -> Column:
    """Parse ``text`` as ``target``, returning null if it is malformed or out of range.

    Surrounding spaces are ignored. With ``decimal_comma``, "61,75" parses as 61.75. "2.300,00"
    still yields null: a period could be a thousands or a decimal separator, and guessing wrong
    would corrupt the value.
    """
    if decimal_comma and isinstance(target, FractionalType):
        text = replace(text, lit(","), lit("."))
    for types, pattern in _TYPE_PATTERNS:
        if isinstance(target, types):
            return when(text.rlike(rf"\A *{pattern} *\z"), text.try_cast(target))
    return text.try_cast(target)


def safe_cast(
    value: Column, source: DataType, target: DataType, *, decimal_comma: bool = False
) -> Column:
    """Cast a value of any type to ``target``, returning null on invalid input or overflow."""
    if isinstance(source, StringType):
        return parse(value, target, decimal_comma=decimal_comma)
    return value.try_cast(target)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, preserving empty fields.

    Most lines contain no quotes and use a plain split. The regex for the rest uses possessive
    quantifiers to avoid backtracking and stack overflows on very long fields.
    """
    quoted_pattern = r'"(?:[^"]++|"")*+"'

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{quoted_pattern}\z"), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({quoted_pattern}|[^,]*+),")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
