"""Full refresh of Silver sales from Bronze."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from strata.bronze.rows import BronzeRows
from strata.errors import require_parameters
from strata.model import MONTH_COLUMNS, SALES
from strata.plans.metrics import MetricsObserver
from strata.silver.edits import StoredEdits
from strata.silver.sales import (
    LOADED_COLUMNS,
    Labels,
    get_dimensions,
    enrich_sales_by_month,
)
from strata.storage.layout import Layout, make_sorted_layout
from strata.storage.table import Table

log = logging.getLogger(__name__)


def build_edited_silver_rows(
    loaded_sales: DataFrame,
    labels: Sequence[Labels],
    edits: StoredEdits,
    skew_from: DataFrame | None = None,
) -> tuple[DataFrame, Layout]:
    """Apply corrections and deletions, then return one Silver row per sale and the write layout."""
    skew_from = loaded_sales if skew_from is None else skew_from
    return enrich_sales_by_month(
        edits.without_deleted(edits.latest(loaded_sales), skew_from), labels, skew_from
    )


def write_silver(
    bronze: BronzeRows, silver: Table, progress: Mapping[str, Any] | None = None
) -> Table:
    """Overwrite Silver from Bronze and the stored edits, including invalid and undated sales."""
    input_observer = MetricsObserver(bronze.sales.select(*LOADED_COLUMNS))
    edits = StoredEdits.of(silver)
    silver_df, base_layout = build_edited_silver_rows(
        input_observer.frame, get_dimensions(bronze), edits, bronze.sales
    )
    output_observer = MetricsObserver(silver_df, invalid=count_if(~col("is_valid")))
    layout = make_sorted_layout(SALES.key, spread=base_layout)
    silver.write(
        output_observer.frame,
        "replace",
        MONTH_COLUMNS,
        layout=layout,
        progress=progress,
    )
    log.info(
        "silver %s: read %d rows, wrote %d sales, %d of them invalid",
        silver.path,
        input_observer.get(),
        output_observer.get(),
        output_observer.get("invalid"),
    )
    return silver


def rebuild_silver(
    spark: SparkSession,
    bronze_db: str,
    silver_path: str,
    *,
    silver_db: str | None = None,
) -> Table:
    """Rebuild the table at ``silver_path`` from the three tables in the Bronze database.

    If ``silver_db`` is set, the result is registered in the catalog as ``<silver_db>.vendas``.
    """
    require_parameters(bronze_db=bronze_db, silver_path=silver_path)
    silver = Table(spark, silver_path, silver_db and f"{silver_db}.{SALES.name}")
    return write_silver(BronzeRows.from_catalog(spark, bronze_db), silver)
