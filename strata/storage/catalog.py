"""Register Parquet folders in the catalog. All tables are external, so the catalog owns no data."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from strata.errors import MissingInput, WriteConflictError
from strata.functions.columns import quoted
from strata.storage.files import Location


def _quote_literal(value: str | None) -> str:
    return "NULL" if value is None else "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"


def quote_identifier(name: str) -> str:
    """Quote a ``database.table`` name for use in a SQL statement."""
    return ".".join(quoted(part) for part in name.split("."))


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, raising ``MissingInput`` if it does not exist."""
    if not spark.catalog.tableExists(quote_identifier(name)):
        raise MissingInput(f"the catalog has no table {name}")
    return spark.table(quote_identifier(name))


def describe_external_table(spark: SparkSession, name: str, path: str) -> dict | None:
    """Return the ``describe_table`` metadata, or ``None`` if the table does not exist.

    Raises ``WriteConflictError`` if it exists but is not an external table at ``path``.
    """
    if not spark.catalog.tableExists(quote_identifier(name)):
        return None
    metadata = describe_table(spark, name)
    location = Location(spark, path)
    if metadata["type"] != "EXTERNAL" or not location.is_at(metadata["location"]):
        raise WriteConflictError(
            f"the catalog has another table than {location} as {name}"
        )
    return metadata


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> bool:
    """Register a Parquet file or folder as ``database.table``; return whether it was (re)created.

    An existing table with a different schema or partitioning is recreated, preserving the
    comments of the columns that remain.
    """
    comments = {}
    if metadata := describe_external_table(spark, name, path):
        existing_schema = spark.table(quote_identifier(name)).schema
        if _get_column_types(existing_schema) == _get_column_types(schema) and metadata[
            "partition_columns"
        ] == list(partition_by):
            return False
        comments = _get_column_comments(metadata)
        spark.sql(f"DROP TABLE {quote_identifier(name)}")
    _create_external_table(spark, name, path, schema, partition_by, comments)
    return True


def _create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    comments: Mapping[str, str],
) -> None:
    ensure_database(spark, name.rpartition(".")[0])
    field_metadata = {column: {"comment": text} for column, text in comments.items()}
    fields = [
        StructField(f.name, f.dataType, True, field_metadata.get(f.name))
        for f in schema.toNullable()
    ]
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({StructType(fields).toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_literal(path)}"
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata.

    Includes ``type``, ``location``, ``partition_columns``, and ``columns`` with their comments.
    """
    rows = spark.sql(f"DESCRIBE EXTENDED {quote_identifier(name)} AS JSON").collect()
    return {"partition_columns": [], **json.loads(rows[0][0])}


def set_column_comments(
    spark: SparkSession, name: str, comments: Mapping[str, str]
) -> None:
    """Set comments on the given columns so that they appear in ``DESCRIBE`` output."""
    metadata = describe_table(spark, name)
    schema = read_table(spark, name).schema
    if metadata["type"] != "EXTERNAL":
        raise WriteConflictError(f"{name} is not an external table")
    # Spark cannot alter a partition column, so recreate the table. Data files are not affected.
    spark.sql(f"DROP TABLE {quote_identifier(name)}")
    partition_by = metadata["partition_columns"]
    _create_external_table(
        spark,
        name,
        metadata["location"],
        schema,
        partition_by,
        _get_column_comments(metadata) | comments,
    )
    if partition_by:
        spark.catalog.recoverPartitions(quote_identifier(name))


def _get_column_comments(metadata: dict) -> dict[str, str]:
    return {
        column["name"]: column["comment"]
        for column in metadata["columns"]
        if "comment" in column
    }


def update_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    to_add: Mapping[str, Sequence[str | None]],
    to_drop: Iterable[Sequence[str | None]],
) -> None:
    """Add and drop catalog partitions. ``to_add`` maps each folder to its partition values."""

    def format_partition_spec(values: Sequence[str | None]) -> str:
        pairs = (
            f"{quoted(c)} = {_quote_literal(v)}"
            for c, v in zip(partition_by, values, strict=True)
        )
        return f"PARTITION ({', '.join(pairs)})"

    if add_specs := " ".join(
        f"{format_partition_spec(v)} LOCATION {_quote_literal(path)}"
        for path, v in to_add.items()
    ):
        spark.sql(f"ALTER TABLE {quote_identifier(name)} ADD IF NOT EXISTS {add_specs}")
    if drop_specs := ", ".join(map(format_partition_spec, to_drop)):
        spark.sql(f"ALTER TABLE {quote_identifier(name)} DROP IF EXISTS {drop_specs}")
