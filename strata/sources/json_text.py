"""Parse a JSON string column with an explicit schema."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, size, when
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from strata.functions.columns import is_true, evaluate_once

_SENTINEL = f"seal_{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_objects(
    df: DataFrame, input_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into the struct ``output_col``, null unless it is a single JSON object.

    Spark ignores content after the first value and accepts an array in place of an object. To
    reject both, the input is wrapped in a two-element array, where it must be followed directly by
    a sentinel. The input cannot spoof the wrapper or the sentinel, because their key is randomly
    generated per process. A field of the wrong type just becomes null; distinguishing that from
    malformed JSON requires a second parse, which runs only on rows that failed the first.
    """
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), col(input_col), lit(f",{sentinel_json}]}}")
    )

    def parse_envelope(element_type: DataType) -> Column:
        envelope_schema = (
            StructType()
            .add(_SENTINEL, ArrayType(element_type))
            .add("fault", StringType())
        )
        return from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)

    def is_fully_parsed(
        result: Column, is_sentinel: Callable[[Column], Column]
    ) -> Column:
        elements = result[_SENTINEL]
        ends_with_sentinel = (size(elements) == 2) & is_sentinel(get(elements, 1))
        return is_true(result["fault"].isNull() & ends_with_sentinel)

    parsed = col(output_col)
    is_object = col(input_col).rlike(r"\A\s*\{") & (
        is_fully_parsed(parsed, lambda last: last[_SENTINEL])
        | evaluate_once(
            parse_envelope(StringType()),
            lambda reparsed: is_fully_parsed(
                reparsed, lambda last: last == sentinel_json
            ),
        )
    )
    parsed_df = df.withColumn(
        output_col,
        parse_envelope(StructType.fromDDL(schema).add(_SENTINEL, BooleanType())),
    )
    return parsed_df.withColumn(
        output_col, when(is_object, get(parsed[_SENTINEL], 0).dropFields(_SENTINEL))
    )
