"""Check that reading a table by path and by catalog name returns the same rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from strata.errors import LakeError, require_parameters
from strata.functions.columns import quoted
from strata.operators.changes import union_labelled
from strata.storage import catalog
from strata.storage.files import escape_glob
from strata.storage.table import Table


class CatalogMismatchError(LakeError):
    """The catalog table's rows differ from those in the files at the table's path."""


def read_verified_by_path(table: Table) -> DataFrame:
    """Read all Parquet files under the table's path and verify that they match the catalog table.

    The comparison uses row counts and a sum of row hashes, so no rows are shuffled.
    """
    require_parameters(catalog_name=table.name)
    catalog_df = catalog.read_table(table.spark, table.name)
    path_df = table.spark.read.schema(catalog_df.schema).parquet(
        escape_glob(table.path)
    )
    columns = [col(quoted(name)) for name in catalog_df.columns]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    signed_df = union_labelled({1: path_df, -1: catalog_df}, "_sign")
    if any(
        signed_df.agg(
            F.sum("_sign"), F.sum(row_hash.cast("decimal(20)") * col("_sign"))
        ).first()
    ):
        raise CatalogMismatchError(
            f"{table.name} does not show the rows at {table.path}"
        )
    return path_df
