"""Validate a table against its declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strata.errors import SchemaMismatchError
from strata.quality.rules import run_quality_gate, not_null


def diff_schemas(
    actual: StructType, expected: StructType, allow_extra: bool = False
) -> list[str]:
    """Return one message for each missing column, type mismatch or unexpected column."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    differences = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if not allow_extra:
        differences += [
            f"{name} is not expected"
            for name in actual_types
            if name not in expected_types
        ]
    return differences


def enforce_schema(
    df: DataFrame, expected: StructType, allow_extra: bool = False
) -> DataFrame:
    """Return ``df`` if it conforms to the expected schema, otherwise raise an error.

    Column names and types are checked without scanning the data. File readers ignore NOT NULL
    constraints, so non-nullable columns are then scanned for nulls.
    """
    if differences := diff_schemas(df.schema, expected, allow_extra):
        raise SchemaMismatchError("; ".join(differences))
    if rules := [
        not_null(f"{f.name}_not_null", f.name) for f in expected if not f.nullable
    ]:
        run_quality_gate(df, rules)
    return df
