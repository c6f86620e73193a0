"""Gold jobs that run on a dataset folder. Each writes scratch tables and returns the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim

from strata.bronze.rows import BronzeRows
from strata.functions.money import to_amount, to_cents
from strata.gold.audit import reconcile_by_region, trace_dashboard_lineage
from strata.gold.customer_history import (
    build_customer_versions,
    aggregate_sales_by_version,
)
from strata.gold.dashboard import (
    rebuild_gold,
    refresh_months,
    write_gold,
    validate_and_write_gold,
)
from strata.gold.marts import build_mart, get_top_customers
from strata.gold.net_revenue import build_net_revenue
from strata.gold.star import Star
from strata.model import MONTH_COLUMNS, SALES
from strata.operators.changes import union_by_name
from strata.quality.rules import FAILURE_MODES, QualityGateError, Rule, unique
from strata.session import run_concurrently
from strata.silver.queries import build_and_register_silver
from strata.silver.rebuild import write_silver
from strata.silver.sales import get_dimensions, get_valid_sales
from strata.silver.updates import merge_corrections
from strata.sources.dataset import load
from strata.storage.layout import is_in_partitions
from strata.storage.scratch import scratch_databases, new_scratch_path
from strata.storage.table import Table

GOLD_RULES = (
    unique("id_unique", "id_venda"),
    Rule("total_positive", "valor_total > 0"),
)


def gold_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard table by region, category and month.

    The measures are revenue, sales count, average sale amount and latest sale time.
    """
    with scratch_databases(spark, "bronze", "silver") as prefix:
        build_and_register_silver(spark, folder, prefix)
        return rebuild_gold(spark, f"{prefix}_silver", new_scratch_path(spark)).read()


def gold_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sales per channel."""
    return build_mart(
        get_valid_sales(load(spark, folder, "vendas"), "canal"),
        Table.scratch(spark),
        dimensions=["dt", trim("canal").alias("canal")],
        measures=["receita", "qtd_vendas", "n_units", "n_customers", "ticket_medio"],
    ).read()


def gold_top_customers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` customers by revenue."""
    sales = get_valid_sales(load(spark, folder, "vendas"))
    top_customers = get_top_customers(sales, load(spark, folder, "clientes"), k)
    return Table.scratch(spark).write(top_customers, "replace").read()


def gold_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history of each customer's name and region, with sales totals per version."""
    versions = build_customer_versions(load(spark, folder, "clientes"))
    version_totals = aggregate_sales_by_version(
        versions, get_valid_sales(load(spark, folder, "vendas"))
    )
    return Table.scratch(spark).write(version_totals, "replace").read()


def gold_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and join its fact table to the customer and product dimensions."""
    bronze = BronzeRows.from_dataset(spark, folder)
    star = Star.at(spark, new_scratch_path(spark))
    star.rebuild(
        get_valid_sales(bronze.sales), get_dimensions(bronze), skew_from=bronze.sales
    )
    df = star.joined().drop(*MONTH_COLUMNS)
    keys = [SALES.key, *star.dimensions]
    return df.select(*keys, *[name for name in df.columns if name not in keys])


def gold_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue net of returns, by category and month."""
    inputs = [
        load(spark, folder, name) for name in ("vendas", "produtos", "devolucoes")
    ]
    return build_net_revenue(
        *inputs, new_scratch_path(spark), Table.scratch(spark)
    ).read()


def gold_refresh_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard table after corrections, flagging rewritten months as ``refreshed``."""
    bronze = BronzeRows.from_dataset(spark, folder)
    corrections = load(spark, folder, "correcoes")
    silver = write_silver(bronze, Table.scratch(spark))
    gold = write_gold(silver.read(), Table.scratch(spark))

    refresh_months(
        silver, gold, merge_corrections(silver, corrections, get_dimensions(bronze))
    )
    is_refreshed = is_in_partitions(MONTH_COLUMNS, gold.changed_partitions(since=0))
    return gold.read().withColumn("refreshed", is_refreshed)


def gold_quality_gate(
    spark: SparkSession, folder: str, rules: tuple[Rule, ...] = GOLD_RULES
) -> DataFrame:
    """Report gate results and published totals per failure mode, for all and for valid sales."""
    silver = write_silver(
        BronzeRows.from_dataset(spark, folder), Table.scratch(spark)
    ).read()
    scopes = {"all": silver, "valid": silver.filter("is_valid")}

    def run_scenario(on_fail: str, scope: str) -> DataFrame:
        gold = Table.scratch(spark)
        try:
            result = validate_and_write_gold(scopes[scope], gold, rules, on_fail)
        except QualityGateError as error:
            result = error.result
        empty_df = spark.range(0).withColumns({"qtd_vendas": lit(0), "receita": lit(0)})
        return (gold.read() if gold.exists else empty_df).agg(
            lit(on_fail).alias("on_fail"),
            lit(scope).alias("scope"),
            lit(result.n_checked).cast("bigint").alias("n_checked"),
            lit(result.n_failed).cast("bigint").alias("n_failed"),
            lit(result.outcome).alias("outcome"),
            coalesce(F.sum("qtd_vendas"), lit(0)).alias("n_published"),
            to_amount(coalesce(F.sum(to_cents(col("receita"))), lit(0))).alias(
                "receita"
            ),
        )

    jobs = [
        partial(run_scenario, on_fail, scope)
        for on_fail in FAILURE_MODES
        for scope in scopes
    ]
    return union_by_name(run_concurrently(spark, jobs))


def silver_gold_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile revenue by region between the stored Silver and Gold tables."""
    silver = write_silver(
        BronzeRows.from_dataset(spark, folder), Table.scratch(spark)
    ).read()
    return reconcile_by_region(silver, write_gold(silver, Table.scratch(spark)).read())


def trace_gold_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each dashboard cell to its source files and batches."""
    return trace_dashboard_lineage(BronzeRows.from_dataset(spark, folder))
