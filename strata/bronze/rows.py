"""Read Bronze as input for Silver: typed rows with non-null keys, not yet deduplicated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from strata.model import ENTITIES, LOAD_DATE_COLUMNS, Entity
from strata.operators.projection import conform_to_schema
from strata.plans.size import has_size_statistics
from strata.sources.dataset import load
from strata.storage import catalog

# Legacy loads, from before the lake stored raw text, are typed Parquet. To avoid rewriting them,
# they are exposed in place as a second table with this suffix.
HISTORY_SUFFIX = "_history"


def cast_to_entity_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast rows to the entity's schema, filtering out those with a null or unparseable key."""
    return conform_to_schema(df, entity.bronze_schema).filter(
        col(entity.key).isNotNull()
    )


def _with_size_estimate(df: DataFrame) -> DataFrame:
    """Add an always-true partition filter if the table has no size statistics.

    Spark assumes a partitioned catalog table is huge until a filter triggers a file listing.
    """
    (date_col,) = LOAD_DATE_COLUMNS
    always_true = coalesce(length(col(date_col).cast("string")), lit(0)) >= 0
    return (
        df.filter(always_true)
        if date_col in df.columns and not has_size_statistics(df)
        else df
    )


def read_entity(spark: SparkSession, database: str, entity: Entity) -> DataFrame:
    """Read an entity's typed rows from the catalog, including its history table if one exists."""
    name = f"{database}.{entity.name}"
    df = cast_to_entity_schema(
        _with_size_estimate(catalog.read_table(spark, name)), entity
    )
    if spark.catalog.tableExists(catalog.quote_identifier(name + HISTORY_SUFFIX)):
        df = df.unionByName(
            cast_to_entity_schema(
                catalog.read_table(spark, name + HISTORY_SUFFIX), entity
            )
        )
    return df


@dataclass(frozen=True)
class BronzeRows:
    sales: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "BronzeRows":
        return cls(*(read_entity(spark, database, entity) for entity in ENTITIES))

    @classmethod
    def from_dataset(cls, spark: SparkSession, folder: str) -> "BronzeRows":
        return cls(*(load(spark, folder, entity.name) for entity in ENTITIES))

    def of(self, entity: Entity) -> DataFrame:
        return (self.sales, self.customers, self.products)[ENTITIES.index(entity)]
