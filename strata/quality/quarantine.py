"""Quarantine for invalid rows, so they neither fail a job nor get silently dropped."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from strata.functions.columns import concat_matching_names
from strata.functions.parsing import safe_cast
from strata.model import MONTH_COLUMNS, SALES, Entity
from strata.operators.joins import prefilter_unless_broadcastable
from strata.plans.metrics import MetricsObserver
from strata.plans.size import broadcast_if_small
from strata.silver.sales import (
    LOADED_COLUMNS,
    RAW_CHANNEL,
    get_current_sales,
    get_invalid_conditions,
    with_cents,
)
from strata.storage.layout import as_given
from strata.storage.merge import merge
from strata.storage.scratch import workspace
from strata.storage.table import Table

log = logging.getLogger(__name__)

_SALE_COLUMNS = (*LOADED_COLUMNS, "valor_total")


def quarantine_rows(
    df: DataFrame,
    invalid_conditions: Mapping[str, Column],
    valid_table: Table,
    quarantine_table: Table,
    columns: Sequence[str] | None = None,
) -> None:
    """Append invalid rows to ``quarantine_table`` and overwrite ``valid_table`` with the rest.

    Both tables receive ``columns`` (default: all); quarantined rows also list their failed checks
    in ``reasons``. The quarantine is written first and skips existing rows, so an interrupted run
    loses no data and a rerun adds no duplicates.
    """
    checked_df = df.select(
        *(columns or df.columns),
        concat_matching_names(invalid_conditions).alias("reasons")
    )
    observer = MetricsObserver(checked_df, invalid=count("reasons"))
    with workspace(df.sparkSession) as scratch:
        checked_df = scratch.materialize(observer.frame)
        invalid_df = checked_df.filter(col("reasons").isNotNull())
        if quarantine_table.exists:
            invalid_df = invalid_df.exceptAll(
                quarantine_table.read().select(*invalid_df.columns)
            )
        quarantine_table.write(invalid_df, "append")
        valid_df = checked_df.filter(col("reasons").isNull()).drop("reasons")
        valid_table.write(valid_df, "replace", layout=as_given)
    invalid_count = observer.get("invalid")
    log.info(
        "%s: %d valid rows, %d invalid rows",
        valid_table.path,
        observer.get() - invalid_count,
        invalid_count,
    )


def quarantine_sales(
    bronze: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Split current sales by validity, without falling back to an older valid version."""
    sales_df = get_current_sales(bronze, "canal", "ingestao_ts")
    quarantine_rows(
        sales_df, get_invalid_conditions(), valid_table, quarantine_table, _SALE_COLUMNS
    )


def release_corrected_sales(
    valid_table: Table, quarantine_table: Table, corrections_df: DataFrame
) -> None:
    """Apply corrections to quarantined sales and move those that become valid to ``valid_table``.

    Only a sale's latest correction is used, and it is ignored if older than the quarantined row.
    The valid table is upserted first, by sale ID, so an interrupted run loses no sales and a rerun
    adds no duplicates.
    """
    quarantined_df = (
        quarantine_table.read()
        .groupBy(SALES.key)
        .agg(F.max("ingestao_ts").alias("held_since"))
    )
    updates_df = get_current_sales(
        prefilter_unless_broadcastable(corrections_df, quarantined_df, SALES.key),
        "canal",
        "ingestao_ts",
    )
    updates_df = updates_df.join(broadcast_if_small(quarantined_df), SALES.key).filter(
        "ingestao_ts >= held_since"
    )
    checked_df = updates_df.select(
        *_SALE_COLUMNS, concat_matching_names(get_invalid_conditions()).alias("reasons")
    )
    observer = MetricsObserver(checked_df, mended=count_if(isnull("reasons")))
    with workspace(valid_table.spark) as scratch:
        checked_df = scratch.materialize(observer.frame)
        merge(valid_table, checked_df.filter("reasons IS NULL"), SALES.key)
        merge(
            quarantine_table,
            checked_df,
            SALES.key,
            admit=lambda df: df.filter("reasons IS NOT NULL"),
        )
    remaining_count = quarantine_table.read().count()
    log.info(
        "%s: released %d sales, %d remain",
        quarantine_table.path,
        observer.get("mended"),
        remaining_count,
    )


def invalid_sales(silver: DataFrame) -> DataFrame:
    """Return invalid Silver sales with their failure ``reasons`` and month columns."""
    invalid_df = with_cents(silver.filter("NOT is_valid")).withColumn(
        "canal", col(RAW_CHANNEL)
    )
    return invalid_df.select(
        *_SALE_COLUMNS,
        concat_matching_names(get_invalid_conditions()).alias("reasons"),
        *MONTH_COLUMNS
    )


def keyless_rows(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return the unmodified Bronze rows whose key is missing or cannot be parsed."""
    if entity.key not in bronze.columns:
        return bronze
    source_type, target_type = (
        schema[entity.key].dataType for schema in (bronze.schema, entity.schema)
    )
    return bronze.filter(
        safe_cast(
            col(entity.key), source_type, target_type, decimal_comma=True
        ).isNull()
    )
