"""Narrow transformations for renaming, casting and null handling. None requires a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, StructType

from strata.functions.columns import all_of, quoted
from strata.functions.parsing import safe_cast


class ColumnMapping(NamedTuple):
    source: str
    target: str
    target_type: str


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim and lowercase names, replacing spaces with underscores.

    Empty or duplicate names get a positional suffix, so no column is lost.
    """
    result = []
    for position, name in enumerate(names, start=1):
        normalized = name.strip(" ").lower().replace(" ", "_") or f"column_{position}"
        while normalized in result:
            normalized = f"{normalized}_{position}"
        result.append(normalized)
    return result


def normalize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*normalize_names(df.columns))


def apply_mapping(df: DataFrame, mapping: Iterable[ColumnMapping]) -> DataFrame:
    """Select, rename and cast the mapped columns. Values that cannot be cast become null."""
    return df.select(
        *[
            safe_cast(
                col(quoted(source)),
                df.schema[source].dataType,
                DataType.fromDDL(target_type),
            ).alias(target)
            for source, target, target_type in mapping
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast string or typed columns to match ``schema`` exactly.

    Decimal commas are accepted. Unparseable values and missing columns become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for name, target_type in ((field.name, field.dataType) for field in schema):
        if name not in source_types:
            casts[name] = lit(None).cast(target_type)
        elif source_types[name] != target_type:
            casts[name] = safe_cast(
                col(quoted(name)), source_types[name], target_type, decimal_comma=True
            )
    return df.withColumns(casts).selectExpr(*map(quoted, schema.fieldNames()))


def apply_null_policy(
    df: DataFrame,
    required: Sequence[str] = (),
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Drop rows with a null in any ``required`` column and fill other nulls from ``defaults``.

    ``is_complete`` flags rows that had no nulls before filling.
    """
    valid_df = df.filter(all_of(col(quoted(name)).isNotNull() for name in required))
    is_complete = all_of(col(quoted(name)).isNotNull() for name in df.columns)
    filled_cols = {
        name: coalesce(quoted(name), lit(value).cast(df.schema[name].dataType))
        for name, value in (defaults or {}).items()
    }
    return valid_df.withColumns({**filled_cols, "is_complete": is_complete})
