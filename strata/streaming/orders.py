"""Streaming pipeline for JSON order messages through Bronze, Silver and Gold."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.bronze.orders import extract_sales_and_rejects
from strata.gold.dashboard import refresh_changed_months
from strata.model import LOAD_DATE_COLUMNS, SALES
from strata.silver.sales import LOADED_COLUMNS, Labels
from strata.silver.updates import merge_increment
from strata.storage.scratch import workspace
from strata.storage.table import Table
from strata.streaming.batches import Batch, start_foreach_batch
from strata.streaming.layers import add_ingestion_metadata, materialize_labels


@dataclass(frozen=True)
class OrderTables:
    """Output tables for raw messages, rejected records, sales and the dashboard."""

    bronze: Table
    quarantine: Table
    silver: Table
    gold: Table


def orders_to_gold(
    messages: DataFrame,
    labels: Sequence[Labels],
    tables: OrderTables,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each order item into Silver as a version of a sale, and refresh Gold.

    Late orders are always accepted, and duplicates count once because Silver keeps one row per
    sale. Bronze and the quarantine table record every delivery.
    """
    labels = materialize_labels(labels)

    def process_batch(batch: Batch) -> None:
        batch.append(
            tables.bronze, add_ingestion_metadata(batch, batch.rows), LOAD_DATE_COLUMNS
        )
        if not batch.is_in(tables.silver):
            with workspace(tables.silver.spark) as scratch:
                items = scratch.materialize(extract_sales_and_rejects(batch.rows))
                rejects = add_ingestion_metadata(
                    batch, items.filter("reason IS NOT NULL")
                )
                batch.append(tables.quarantine, rejects, LOAD_DATE_COLUMNS)
                sales = items.withColumnRenamed("recebido_ts", "ingestao_ts")
                increment = {
                    SALES.name: sales.filter("reason IS NULL").select(*LOADED_COLUMNS)
                }
                merge_increment(tables.silver, labels, increment, batch.progress)
        batch.tidy(tables.silver)
        refresh_changed_months(tables.silver, tables.gold.refresh())

    return start_foreach_batch(messages, checkpoint, process_batch, every)
