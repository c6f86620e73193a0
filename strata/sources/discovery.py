"""Discover the schema and partitions of Parquet folders and register them in the catalog."""

import logging

from pyspark.sql import SparkSession

from strata.errors import MissingInput
from strata.storage import catalog
from strata.storage.files import Location
from strata.storage.table import Table

log = logging.getLogger(__name__)


def discover_table(spark: SparkSession, path: str, database: str) -> str:
    """Register a folder as an external table in ``database`` and return its qualified name.

    The table is named after the folder, and no data is copied. Rerunning picks up added or removed
    columns and partitions.
    """
    name = f"{database}.{Location(spark, path).name}"
    table = Table(spark, path)
    schema = table.schema
    partition_by = table.partition_by
    catalog.register_table(spark, name, table.path, schema, partition_by)
    if partition_by:
        spark.sql(f"REPAIR TABLE {catalog.quote_identifier(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(catalog.quote_identifier(name))
    log.info("%s: %d columns, partitioned by %s", name, len(schema), partition_by)
    return name


def discover_tables(spark: SparkSession, path: str, database: str) -> list[str]:
    """Run ``discover_table`` on each immediate subfolder of ``path`` and return the table names."""
    root = Location(spark, path)
    tables = root.folders()
    if not tables:
        raise MissingInput(f"there are no tables in {root}")
    return [discover_table(spark, f"{root}/{table}", database) for table in tables]
