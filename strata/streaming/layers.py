"""Streaming writes to Bronze, Silver and Gold, independent of batch boundaries and arrival order.

Each writer starts and returns a query; see ``start_foreach_batch`` for ``checkpoint`` and
``every``. Unbounded state is stored in the tables rather than in executor state.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import to_cents
from strata.gold.marts import summarize
from strata.model import LOAD_DATE_COLUMNS, MONTH_COLUMNS, SALES
from strata.operators.changes import missing_from, union_by_name
from strata.session import run_concurrently
from strata.silver.sales import (
    LOADED_COLUMNS,
    RAW_CHANNEL,
    Labels,
    enrich_sales,
    with_derived_columns,
)
from strata.silver.updates import merge_increment
from strata.storage.layout import collect_partitions
from strata.storage.scratch import materialize
from strata.storage.table import Table
from strata.streaming.batches import Batch, start_foreach_batch

ALLOWED_DELAY = timedelta(hours=72)
DAY_PARTITION_COLUMNS = ("dt",)


def append_messages(
    messages: DataFrame, bronze: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append every delivered message to Bronze unchanged, partitioned by ingestion date."""

    def process_batch(batch: Batch) -> None:
        batch.append(
            bronze, add_ingestion_metadata(batch, batch.rows), LOAD_DATE_COLUMNS
        )

    return start_foreach_batch(messages, checkpoint, process_batch, every)


def append_first_occurrences(
    stream: DataFrame,
    output: Table,
    checkpoint: str,
    every: str | None = None,
    *,
    columns: Sequence[str] = tuple(SALES.columns),
    time: str = "data_venda",
) -> StreamingQuery:
    """Append the deduplicated ``columns`` of a stream, however late a row or its duplicate arrives.

    The output is partitioned by the date of ``time``, which must be one of ``columns``. Each batch
    is compared only with the existing partitions for its own dates.
    """

    def process_batch(batch: Batch) -> None:
        _append_deduplicated(batch, batch.rows.select(*columns), time, output)

    return start_foreach_batch(stream, checkpoint, process_batch, every)


def append_enriched(
    sales: DataFrame,
    labels: Sequence[Labels],
    output: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich, flag and append every row, using a snapshot of the labels taken at query start."""
    labels = materialize_labels(labels)

    def process_batch(batch: Batch) -> None:
        batch.append(
            output, enrich_sales(batch.rows, labels).drop(RAW_CHANNEL), MONTH_COLUMNS
        )

    return start_foreach_batch(sales, checkpoint, process_batch, every)


def upsert_silver(
    sales: DataFrame,
    labels: Sequence[Labels],
    silver: Table,
    checkpoint: str,
    every: str | None = None,
    bronze_sales: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert each batch into Silver, keeping the latest version of every sale.

    See ``merge_increment`` for ``bronze_sales``.
    """
    labels = materialize_labels(labels)

    def process_batch(batch: Batch) -> None:
        if not batch.is_in(silver):
            merge_increment(
                silver, labels, {SALES.name: batch.rows}, batch.progress, bronze_sales
            )
        batch.tidy(silver)

    return start_foreach_batch(sales, checkpoint, process_batch, every)


def maintain_daily_revenue(
    sales: DataFrame,
    customers: Labels,
    daily: Table,
    counted: Table,
    late: Table,
    checkpoint: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate the stream's valid rows into ``daily`` revenue by day and region.

    A row ingested more than ``allowed_delay`` after its sale goes to ``late`` and only increments
    ``n_late``. Lateness depends on the row alone, unlike a watermark, which depends on earlier
    rows. On-time rows are deduplicated against ``counted``, so each is counted once.
    """
    (customers,) = materialize_labels([customers])
    is_late = col("ingestao_ts") > col("data_venda") + lit(allowed_delay)

    def process_batch(batch: Batch) -> None:
        if batch.is_in(daily):
            return
        valid_df = with_derived_columns(batch.rows).filter("is_valid")
        late_df = valid_df.filter(is_late).select(*LOADED_COLUMNS, *MONTH_COLUMNS)
        on_time_df = valid_df.filter(~is_late).select(*SALES.columns)
        writes = [
            lambda: batch.append(
                late, late_df.withColumn("batch_id", lit(batch.id)), MONTH_COLUMNS
            ),
            lambda: _append_deduplicated(batch, on_time_df, "data_venda", counted),
        ]
        run_concurrently(daily.spark, writes)
        on_time_increment = with_derived_columns(batch.appended(counted)).withColumn(
            "qtd_vendas", lit(1)
        )
        late_increment = (
            with_derived_columns(batch.appended(late))
            .withColumn("n_late", lit(1))
            .drop("cents")
        )
        _update_daily_totals(
            batch, union_by_name([on_time_increment, late_increment]), customers, daily
        )

    return start_foreach_batch(sales, checkpoint, process_batch, every)


def materialize_labels(labels: Sequence[Labels]) -> list[Labels]:
    """Materialize the dimension labels once to avoid recomputing them for every batch."""
    jobs = [partial(materialize, dimension.rows) for dimension in labels]
    materialized_dfs = run_concurrently(labels[0].rows.sparkSession, jobs)
    return [
        replace(dimension, rows=df) for dimension, df in zip(labels, materialized_dfs)
    ]


def add_ingestion_metadata(batch: Batch, messages: DataFrame) -> DataFrame:
    """Add ingestion date and batch ID columns to the messages."""
    ingestion_date = col("recebido_ts").cast("date")
    return messages.withColumns(
        {"dt_ingestao": ingestion_date, "batch_id": lit(batch.id)}
    )


def _append_deduplicated(
    batch: Batch, rows: DataFrame, time: str, target: Table
) -> None:
    """Append new distinct rows. Duplicates share ``time``, so only the batch's dates are read."""
    if batch.is_in(target):
        return
    rows = rows.withColumn("dt", col(time).cast("date"))
    new_df = rows.distinct()
    if target.exists:
        new_df = missing_from(
            rows, target.read(collect_partitions(rows, DAY_PARTITION_COLUMNS))
        )
    batch.append(
        target, new_df.withColumn("batch_id", lit(batch.id)), DAY_PARTITION_COLUMNS
    )


def _update_daily_totals(
    batch: Batch, increment: DataFrame, customers: Labels, daily: Table
) -> None:
    input_dfs = [customers.attach(increment)]
    if daily.exists:
        existing_totals = daily.read(collect_partitions(increment, MONTH_COLUMNS))
        input_dfs.append(existing_totals.withColumn("cents", to_cents(col("receita"))))
    count_columns = ["qtd_vendas", "n_late"]
    measures = ["receita", *[F.sum(name).alias(name) for name in count_columns]]
    totals = summarize(
        union_by_name(input_dfs), ["dt", "cliente_regiao", *MONTH_COLUMNS], measures
    )
    totals = totals.fillna(0, ["receita", *count_columns])
    daily.write(totals, "replace_partitions", MONTH_COLUMNS, progress=batch.progress)
