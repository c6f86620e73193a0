"""Silver jobs that run on a dataset folder. Each writes scratch tables and returns the results."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strata.bronze.rows import BronzeRows
from strata.functions.times import timestamp_ntz_literal
from strata.model import MONTH_COLUMNS, SALES
from strata.operators.changes import union_labelled
from strata.plans.size import broadcast_if_small
from strata.quality.quarantine import quarantine_sales, release_corrected_sales
from strata.silver.customers import masked_customers
from strata.silver.edits import StoredEdits
from strata.silver.history import build_change_report, summarize_months_by_version
from strata.silver.rebuild import rebuild_silver, write_silver
from strata.silver.sales import SILVER_COLUMNS, get_current_sales, get_dimensions
from strata.silver.updates import delete_requested, merge_corrections
from strata.sources.dataset import load, register_bronze
from strata.storage.history import read_version
from strata.storage.layout import as_given
from strata.storage.merge import merge
from strata.storage.scratch import scratch_databases, new_scratch_path
from strata.storage.table import Table

log = logging.getLogger(__name__)


def build_and_register_silver(spark: SparkSession, folder: str, prefix: str) -> Table:
    """Register the dataset as ``<prefix>_bronze`` and build ``<prefix>_silver.vendas`` from it."""
    bronze_db = f"{prefix}_bronze"
    register_bronze(spark, folder, bronze_db)
    return rebuild_silver(
        spark, bronze_db, new_scratch_path(spark), silver_db=f"{prefix}_silver"
    )


def _get_unenriched_sales(versions: DataFrame) -> DataFrame:
    return get_current_sales(versions, "canal", "ingestao_ts").drop("cents")


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver sales: one typed, enriched, validity-flagged row per sale."""
    with scratch_databases(spark, "bronze", "silver") as prefix:
        return (
            build_and_register_silver(spark, folder, prefix)
            .read()
            .select(*SILVER_COLUMNS)
        )


def silver_merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge corrections into the Silver sales table and return its contents."""
    dimensions = get_dimensions(BronzeRows.from_dataset(spark, folder))
    with scratch_databases(spark, "bronze", "silver") as prefix:
        silver = build_and_register_silver(spark, folder, prefix)
        merge_corrections(silver, load(spark, folder, "correcoes"), dimensions)
    return silver.read().select(*SILVER_COLUMNS)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid current sales and return them with their failure reasons."""
    valid = Table.scratch(spark)
    quarantine = Table.scratch(spark)
    quarantine_sales(load(spark, folder, "vendas"), valid, quarantine)
    return quarantine.read()


def quarantine_release(spark: SparkSession, folder: str) -> DataFrame:
    """Apply corrections to the quarantine and return all sales with old and new failure reasons."""
    valid = Table.scratch(spark)
    quarantine = Table.scratch(spark)
    quarantine_sales(load(spark, folder, "vendas"), valid, quarantine)
    release_corrected_sales(valid, quarantine, load(spark, folder, "correcoes"))
    old_reasons = read_version(quarantine, 0).select(
        SALES.key, col("reasons").alias("old_reasons")
    )
    current_sales = union_labelled(
        {"quarantine": quarantine.read(), "valid": valid.read()}, "stored_in"
    )
    joined_df = current_sales.join(broadcast_if_small(old_reasons), SALES.key, "left")
    return joined_df.select(*quarantine.read().columns, "old_reasons", "stored_in")


def lake_rebuild_with_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver sales from Bronze, applying the stored corrections and deletion requests."""
    silver = Table.scratch(spark)
    edits = StoredEdits.of(silver)
    edits.add_corrections(load(spark, folder, "correcoes"))
    edits.add_requests(load(spark, folder, "exclusoes"))
    write_silver(BronzeRows.from_dataset(spark, folder), silver)
    return silver.read().select(*SILVER_COLUMNS)


def silver_customers_masked(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Silver customer table with masked tax IDs and hashed emails."""
    customers = masked_customers(
        load(spark, folder, "clientes"), load(spark, folder, "clientes_pii")
    )
    return Table.scratch(spark).write(customers, "replace", layout=as_given).read()


def silver_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deletion requests to the sales table and return the remaining sales."""
    sales = Table.scratch(spark).write(
        _get_unenriched_sales(load(spark, folder, "vendas")), "replace", MONTH_COLUMNS
    )
    delete_requested(sales, load(spark, folder, "exclusoes"))
    return sales.read().select(
        "id_venda", "id_cliente", "data_venda", "valor_total", *MONTH_COLUMNS
    )


def silver_time_travel(
    spark: SparkSession,
    folder: str,
    second_merge_from: datetime = datetime(2026, 7, 21),
) -> DataFrame:
    """Return monthly sales totals before, between and after two merges of corrections."""
    sales = Table.scratch(spark).write(
        _get_unenriched_sales(load(spark, folder, "vendas")), "replace", MONTH_COLUMNS
    )
    corrections = load(spark, folder, "correcoes")
    is_first_batch = col("ingestao_ts") < timestamp_ntz_literal(second_merge_from)
    for merge_number, batch_filter in enumerate(
        [is_first_batch, ~is_first_batch], start=1
    ):
        updates = _get_unenriched_sales(corrections.filter(batch_filter))
        merge(sales, updates, SALES.key, progress={"merges": merge_number})
    for commit in sales.writes():
        log.info("version %d committed at %s", commit.number, commit.committed_at)
    return summarize_months_by_version(sales)


def merge_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the sales inserted, updated or deleted by the corrections and deletion requests."""
    return build_change_report(
        *(load(spark, folder, t) for t in ("vendas", "correcoes", "exclusoes"))
    )
