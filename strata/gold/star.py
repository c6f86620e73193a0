"""Star schema of valid sales for BI tools: a narrow fact table and two dimension tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strata.model import MONTH_COLUMNS
from strata.operators.changes import union_by_name
from strata.operators.joins import lookup_join
from strata.operators.sequences import with_global_row_number
from strata.session import create_local_dataframe, run_concurrently
from strata.silver.sales import Labels
from strata.storage.table import Table

# Surrogate key of the unknown member row, shared by all null and unmatched IDs.
UNKNOWN_KEY = 0

_FACT_COLUMNS = (
    "id_venda",
    "id_cliente",
    "id_produto",
    "data_venda",
    "valor_total",
    *MONTH_COLUMNS,
)


@dataclass(frozen=True)
class Star:
    """A fact table and its dimension tables, indexed by surrogate key column name."""

    fact: Table
    dimensions: dict[str, Table]

    @classmethod
    def at(cls, spark: SparkSession, root: str, database: str | None = None) -> "Star":
        def get_table(name: str) -> Table:
            return Table(spark, f"{root}/{name}", database and f"{database}.{name}")

        dimensions = {
            "cliente_key": get_table("dim_cliente"),
            "produto_key": get_table("dim_produto"),
        }
        return cls(get_table("fato_vendas"), dimensions)

    def rebuild(
        self,
        sales: DataFrame,
        dimensions: Sequence[Labels],
        skew_from: DataFrame | None = None,
    ) -> "Star":
        """Rebuild the customer and product dimensions, then the fact table from valid ``sales``.

        Surrogate keys are stable across builds, so the previous fact table still joins correctly
        while the new one is being written. See ``lookup_join`` for ``skew_from``.
        """
        dimension_specs = list(zip(self.dimensions.items(), dimensions, strict=True))
        jobs = [
            partial(_write_dimension, table, key, labels)
            for (key, table), labels in dimension_specs
        ]
        run_concurrently(self.fact.spark, jobs)

        facts = sales.select(*_FACT_COLUMNS)
        skew_from = sales if skew_from is None else skew_from
        for (key, table), labels in dimension_specs:
            key_lookup = table.read().select(labels.key, key)
            facts = lookup_join(facts, key_lookup, labels.key, skew_from=skew_from)
        facts = facts.fillna(UNKNOWN_KEY, list(self.dimensions))
        self.fact.write(
            facts.select(*self.dimensions, *_FACT_COLUMNS), "replace", MONTH_COLUMNS
        )
        return self

    def joined(self) -> DataFrame:
        """Read the fact table and join the attributes of both dimension tables."""
        df = facts = self.fact.read()
        for key, table in self.dimensions.items():
            attributes = table.read().drop(*_FACT_COLUMNS)
            df = lookup_join(df, attributes, key, "inner", skew_from=facts)
        return df


def _write_dimension(table: Table, key: str, labels: Labels) -> None:
    """Overwrite a dimension, preserving the surrogate keys of existing IDs.

    New IDs get sequential keys after the current maximum.
    """
    dfs = [create_local_dataframe(table.spark, [(UNKNOWN_KEY,)], f"{key} bigint")]
    new_rows, max_key = labels.rows, UNKNOWN_KEY
    if table.exists:
        existing_keys = table.read().select(labels.key, key)
        joined = labels.rows.join(existing_keys, labels.key, "left")
        dfs.append(joined.filter(col(key).isNotNull()))
        new_rows = joined.filter(col(key).isNull())
        max_key = existing_keys.agg(F.max(key)).first()[0]
    dfs.append(
        with_global_row_number(new_rows, [labels.key], key).withColumn(
            key, col(key) + max_key
        )
    )
    table.write(union_by_name(dfs).fillna(labels.defaults), "replace")
