"""Flatten nested records into relational tables."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.types import ArrayType, DataType, StructType

from strata.functions.columns import quoted


def _flatten_struct(column: Column, name: str, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_struct(
                column[field.name], f"{name}_{field.name}", field.dataType
            )
    else:
        yield column.alias(name)


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into top-level columns: ``a.b.c`` becomes ``a_b_c``."""
    return df.select(
        *[
            leaf
            for f in df.schema
            for leaf in _flatten_struct(col(quoted(f.name)), f.name, f.dataType)
        ]
    )


def explode_child_rows(
    df: DataFrame, parent_cols: Sequence[str], array_col: str, index_col: str
) -> DataFrame:
    """Explode ``array_col`` into rows with ``parent_cols`` and a zero-based ``index_col``.

    Struct elements are expanded into columns. Empty or null arrays produce no rows.
    """
    # With a non-outer explode, Spark evaluates the array two more times to check it is not empty.
    elements = posexplode_outer(quoted(array_col)).alias(index_col, array_col)
    exploded = df.select(*parent_cols, elements).filter(
        col(quoted(index_col)).isNotNull()
    )
    if isinstance(exploded.schema[array_col].dataType, StructType):
        return exploded.select(*parent_cols, index_col, f"{quoted(array_col)}.*")
    return exploded


def relationalize(
    df: DataFrame, keys: Sequence[str], table_name: str
) -> dict[str, DataFrame]:
    """Return a flat root table and a child table per array at any depth, linked by ``keys``."""
    flattened = flatten(df)
    array_cols = [
        field.name
        for field in flattened.schema
        if isinstance(field.dataType, ArrayType)
    ]
    tables = {table_name: flattened.drop(*array_cols)}
    for array_col in array_cols:
        index_col = f"{array_col}_index"
        children = explode_child_rows(flattened, keys, array_col, index_col)
        tables.update(
            relationalize(children, [*keys, index_col], f"{table_name}_{array_col}")
        )
    return tables
