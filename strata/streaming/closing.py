"""Finalized daily revenue: each day is emitted once, when an event-time watermark closes it.

Spark's built-in windowed aggregation silently drops rows that arrive after that point. This module
instead stores the watermark with the tables and routes late rows to a separate table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import to_cents
from strata.gold.marts import summarize
from strata.model import MONTH_COLUMNS
from strata.operators.changes import union_by_name, union_labelled
from strata.silver.sales import LOADED_COLUMNS, with_derived_columns
from strata.storage.scratch import workspace
from strata.storage.table import Table
from strata.streaming.batches import Batch, start_foreach_batch

_MEASURES = ("receita", "qtd_vendas")
_FIRST_OPEN_DAY = "first_open_day"


@dataclass(frozen=True)
class DayBooks:
    """Daily revenue tables. Each valid row goes to ``closed`` or ``open`` totals, or to ``late``."""

    closed: Table
    open: Table
    late: Table
    dimensions: Sequence[str]

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, dimensions: Sequence[str] = ()
    ) -> "DayBooks":
        return cls(
            *(Table(spark, f"{root}/{name}") for name in ("closed", "open", "late")),
            dimensions,
        )

    def totals(self) -> DataFrame:
        """Return revenue and sales by day and dimensions, with the source table as ``status``."""
        group_keys = ["dt", *self.dimensions]
        late_totals = summarize(
            with_derived_columns(self.late.read()), group_keys, _MEASURES
        )
        totals_by_status = {
            "closed": self.closed.read(),
            "open": self.open.read(),
            "late": late_totals,
        }
        return union_labelled(totals_by_status, "status").select(
            *group_keys, *_MEASURES, "status"
        )


def close_days(
    sales: DataFrame,
    books: DayBooks,
    delay: timedelta,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream's valid rows by UTC day, and finalize each day ``delay`` after it ends.

    The watermark follows the latest sale time seen. A sale dated after its own ingestion counts
    toward its day, but its time is capped at the ingestion time when advancing the watermark.
    Otherwise a future-dated sale would close every day up to its date.
    """
    watermark = F.max(least("data_venda", "ingestao_ts")) - lit(delay)
    group_keys = ["dt", *books.dimensions, *MONTH_COLUMNS]

    def process_batch(batch: Batch) -> None:
        if batch.is_in(books.open):
            return
        first_open_day = date.fromisoformat(
            books.open.progress.get(_FIRST_OPEN_DAY, str(date.min))
        )
        valid_df = with_derived_columns(batch.rows).filter("is_valid")
        is_late = col("dt") < lit(str(first_open_day)).cast("date")
        batch.append(
            books.late,
            valid_df.filter(is_late).select(*LOADED_COLUMNS, *MONTH_COLUMNS),
            MONTH_COLUMNS,
        )

        input_dfs = [
            valid_df.filter(~is_late).select(
                *group_keys, "cents", lit(1).alias("qtd_vendas")
            )
        ]
        if books.open.exists:
            input_dfs.append(
                books.open.read().withColumn("cents", to_cents(col("receita")))
            )
        measures = ["receita", F.sum("qtd_vendas").alias("qtd_vendas")]
        first_open_day = max(
            first_open_day,
            valid_df.agg(watermark.cast("date")).first()[0] or first_open_day,
        )
        is_closed = col("dt") < lit(str(first_open_day)).cast("date")
        with workspace(books.open.spark) as scratch:
            daily_totals = scratch.materialize(
                summarize(union_by_name(input_dfs), group_keys, measures)
            )
            batch.append(books.closed, daily_totals.filter(is_closed), MONTH_COLUMNS)
            progress = {**batch.progress, _FIRST_OPEN_DAY: str(first_open_day)}
            books.open.write(
                daily_totals.filter(~is_closed), "replace", progress=progress
            )

    return start_foreach_batch(sales, checkpoint, process_batch, every)
