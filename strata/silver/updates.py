"""Incremental updates to the Silver table.

Each function is idempotent, writes Silver at most once, rewrites only files with changed sales,
and returns the affected month partitions. All honour Silver's ``StoredEdits``.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strata.bronze.rows import BronzeRows
from strata.bronze.watermarks import advance_watermarks, read_increment, read_watermarks
from strata.errors import require_parameters
from strata.model import CUSTOMERS, ENTITIES, MONTH_COLUMNS, PRODUCTS, SALES, Entity
from strata.session import run_concurrently
from strata.silver.edits import DELETION_KEYS, StoredEdits
from strata.silver.rebuild import build_edited_silver_rows
from strata.silver.sales import (
    RAW_CHANNEL,
    Labels,
    get_dimensions,
    enrich_sales_by_month,
    build_silver_rows,
)
from strata.storage.layout import Partition
from strata.storage.merge import (
    Transform,
    apply_edits,
    delete,
    merge,
    plan_update,
    plan_upsert,
)
from strata.storage.scratch import workspace
from strata.storage.table import Table

log = logging.getLogger(__name__)

_STORED_PRECEDENCE = [
    RAW_CHANNEL if name == "canal" else name for name in SALES.precedence()
]


def merge_increment(
    silver: Table,
    labels: Sequence[Labels],
    new_rows: Mapping[str, DataFrame],
    progress: Mapping[str, Any] | None = None,
    bronze_sales: DataFrame | None = None,
) -> set[Partition]:
    """Merge unprocessed Bronze rows into Silver, producing the same result as a full rebuild.

    ``new_rows`` maps table names to those rows, and ``labels`` holds the current customer and
    product dimensions. A sale replaces the stored row only if it is a newer version. Customer and
    product rows update the dimension attributes of matching stored sales. The first batch of
    sales creates the table.

    Without ``bronze_sales``, a sale deleted at its customer's request could be reinserted from a
    stale version that has a different customer id.
    """
    edits, planners = StoredEdits.of(silver), []
    if (sales := new_rows.get(SALES.name)) is not None:
        if not silver.exists:
            initial_rows, layout = build_edited_silver_rows(sales, labels, edits)
            silver.write(
                initial_rows, "replace", MONTH_COLUMNS, layout=layout, progress=progress
            )
            return silver.partitions
        sales, layout = enrich_sales_by_month(
            edits.latest_of_arrived(sales, bronze_sales), labels, sales
        )
    with workspace(silver.spark) as scratch:
        for entity, dimension in zip((CUSTOMERS, PRODUCTS), labels, strict=True):
            if entity.name in new_rows:
                dimension_updates = dimension.of(new_rows[entity.name])
                planners.append(
                    partial(plan_update, silver, scratch, dimension_updates, entity.key)
                )
        if sales is not None:
            upsert_args = (
                SALES.key,
                _STORED_PRECEDENCE,
                _get_deletion_filter(edits),
                layout,
            )
            planners.append(partial(plan_upsert, silver, scratch, sales, *upsert_args))
        months = apply_edits(silver, run_concurrently(silver.spark, planners), progress)
    log.info("silver %s: rewrote %d months", silver.path, len(months))
    return months


def _get_deletion_filter(edits: StoredEdits) -> Transform | None:
    return edits.without_deleted if edits.requests.exists else None


def load_since_watermark(
    silver: Table,
    bronze: BronzeRows,
    control: Table,
    entities: Sequence[Entity] = ENTITIES,
) -> set[Partition]:
    """Merge the rows of ``entities`` ingested after their watermarks in the control table.

    Watermarks advance only after Silver is written. If the job fails in between, the next run
    safely reprocesses the same rows. If Silver does not exist yet, all rows are loaded.
    """
    watermarks = read_watermarks(control) if silver.exists else {}
    increments = {
        e.name: read_increment(bronze.of(e), watermarks.get(e.name)) for e in entities
    }
    new_rows = {
        name: inc.rows
        for name, inc in increments.items()
        if not (inc.is_empty and silver.exists)
    }
    months = merge_increment(
        silver, get_dimensions(bronze), new_rows, bronze_sales=bronze.sales
    )
    advance_watermarks(control, increments)
    return months


def backfill(
    silver: Table, bronze: BronzeRows, start: date, end: date
) -> set[Partition]:
    """Reprocess the sales ingested from ``start`` to ``end`` (inclusive) in a single pass."""
    require_parameters(start=start, end=end)
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start on {start}")
    sales_in_range = bronze.sales.filter(col("dt_ingestao").between(start, end))
    return merge_increment(
        silver,
        get_dimensions(bronze),
        {SALES.name: sales_in_range},
        bronze_sales=bronze.sales,
    )


def merge_corrections(
    silver: Table, corrections: DataFrame, labels: Sequence[Labels]
) -> set[Partition]:
    """Upsert the latest correction per sale id, replacing the whole row regardless of its age.

    Corrections are persisted, so reprocessing overrides one only with a version ingested later.
    """
    edits = StoredEdits.of(silver)
    edits.add_corrections(corrections)
    return merge(
        silver,
        build_silver_rows(corrections, labels),
        SALES.key,
        admit=_get_deletion_filter(edits),
    )


def delete_requested(sales: Table, requests: DataFrame) -> set[Partition]:
    """Delete all sales that match a deletion request on ``id_venda`` or ``id_cliente``.

    Requests are persisted, so no later load, correction or rebuild can restore a deleted sale.
    """
    edits = StoredEdits.of(sales)
    edits.add_requests(requests)
    return delete(
        sales, requests, DELETION_KEYS, {"requests_applied": edits.requests.number}
    )
