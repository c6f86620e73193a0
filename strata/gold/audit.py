"""Reconcile the dashboard table with Silver and trace its lineage to Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strata.bronze.rows import BronzeRows
from strata.functions.columns import is_true
from strata.functions.money import to_amount, to_cents
from strata.gold.dashboard import DASHBOARD_GRAIN
from strata.gold.marts import get_measure, summarize
from strata.operators.joins import lookup_join
from strata.silver.sales import (
    get_dimensions,
    get_valid_sales,
    with_cents,
    join_dimensions,
)
from strata.storage.scratch import materialize


def reconcile_by_region(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare revenue (to the cent) and sales counts per region between Silver and Gold.

    A region missing from either layer is reported as a mismatch.
    """
    silver_totals = summarize(
        with_cents(silver.filter("is_valid")),
        ["cliente_regiao"],
        [
            get_measure("receita", "silver_receita"),
            get_measure("qtd_vendas", "silver_qtd"),
        ],
    )
    gold_totals = gold.groupBy("cliente_regiao").agg(
        to_amount(F.sum(to_cents(col("receita")))).alias("gold_receita"),
        F.sum("qtd_vendas").alias("gold_qtd"),
    )
    revenue_matches = col("silver_receita") == col("gold_receita")
    totals_match = is_true(revenue_matches & (col("silver_qtd") == col("gold_qtd")))
    return silver_totals.join(gold_totals, "cliente_regiao", "full").withColumn(
        "agrees", totals_match
    )


def trace_dashboard_lineage(bronze: BronzeRows) -> DataFrame:
    """Return the source files and batches of each dashboard cell, with their share of its revenue.

    Lineage columns are carried through deduplication, because joining back to Bronze would also
    match each sale's duplicates.
    """
    lineage_columns = ("arquivo_origem", "batch_id")
    sales = join_dimensions(
        get_valid_sales(bronze.sales, *lineage_columns),
        get_dimensions(bronze),
        bronze.sales,
    )
    source_totals = materialize(
        summarize(
            sales,
            [*DASHBOARD_GRAIN, *lineage_columns],
            ["qtd_vendas", F.sum("cents").alias("cents")],
        )
    )
    cell_totals = source_totals.groupBy(*DASHBOARD_GRAIN).agg(
        F.sum("cents").alias("cell_cents")
    )
    return lookup_join(source_totals, cell_totals, DASHBOARD_GRAIN, "inner").select(
        *DASHBOARD_GRAIN,
        *lineage_columns,
        "qtd_vendas",
        to_amount(col("cents")).alias("receita"),
        (col("cents") / col("cell_cents")).alias("cell_share"),
    )
