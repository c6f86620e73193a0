"""Load monitoring: file arrival times, row outcomes and ingestion delays."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from strata.model import SALES
from strata.silver.sales import (
    PRICING_COLUMNS,
    get_current_records,
    with_derived_columns,
)

# A day's files are due when its nightly run starts, at 02:00 on the next day.
NIGHTLY_DEADLINE = timedelta(days=1, hours=2)


def arrivals_by_day(
    lines_df: DataFrame, deadline: timedelta = NIGHTLY_DEADLINE
) -> DataFrame:
    """Classify each folder date, including gaps, as ready, partial, late or missing.

    ``lines_df`` has one row per landed line, with ``arquivo`` (file), ``dt`` and ``chegada_ts``.
    """
    is_late = col("chegada_ts") > col("dt").cast("timestamp_ntz") + lit(deadline)
    counts = {
        "n_files": count("*"),
        "n_late_files": count_if(is_late),
        "n_lines": F.sum("count"),
        "n_late_lines": F.sum(when(is_late, col("count"))),
    }
    arrivals_df = (
        lines_df.groupBy("arquivo", "dt", "chegada_ts")
        .count()
        .groupBy("dt")
        .agg(
            *[c.alias(n) for n, c in counts.items()],
            F.min("chegada_ts").alias("first_arrival"),
        )
    )
    date_range_df = lines_df.agg(sequence(F.min("dt"), F.max("dt")).alias("days"))
    date_spine_df = date_range_df.select(explode("days").alias("dt"))
    status = (
        when(col("n_files") == 0, "missing")
        .when(col("n_late_files") == col("n_files"), "late")
        .when(col("n_late_files") > 0, "partial")
        .otherwise("ready")
    )
    daily_df = date_spine_df.join(arrivals_df, "dt", "left").fillna(0, list(counts))
    return daily_df.select("dt", status.alias("status"), *counts, "first_arrival")


def load_metrics(sales_df: DataFrame) -> DataFrame:
    """Count files, rows, new sales and row outcomes for each Bronze load.

    Each row is classified by its current status: valid, invalid or superseded.
    """
    loads_df = sales_df.groupBy("batch_id").agg(
        F.min("ingestao_ts").alias("loaded_at"),
        count_distinct("arquivo_origem").alias("n_files"),
        count("*").alias("n_rows"),
    )
    current_df = get_current_records(
        SALES, sales_df, [*PRICING_COLUMNS, "batch_id"], first_batch=F.min("batch_id")
    )
    # A sale counts as new in its first load, and as valid or invalid in its current version's load.
    validity = when(col("is_valid"), "valid").otherwise("invalid")
    events = array(
        struct(col("first_batch").alias("batch_id"), lit("new").alias("event")),
        struct("batch_id", validity.alias("event")),
    )
    counts = [
        count_if(col("event") == e).alias(f"n_{e}") for e in ("new", "valid", "invalid")
    ]
    outcomes_df = (
        with_derived_columns(current_df)
        .select(inline(events))
        .groupBy("batch_id")
        .agg(*counts)
    )
    superseded_count = col("n_rows") - col("n_valid") - col("n_invalid")
    return (
        loads_df.join(outcomes_df, "batch_id", "left")
        .fillna(0)
        .withColumn("n_superseded", superseded_count)
    )


def load_delays(sales_df: DataFrame) -> DataFrame:
    """Count Bronze rows by ingestion delay in days, with the cumulative share loaded.

    Use this to size streaming watermarks and the nightly load's lookback window. Undated rows sort
    last. The unpartitioned window processes only one row per distinct delay.
    """
    delay = datediff("dt_ingestao", col("data_venda").cast("date")).alias("delay_days")
    cumulative_window = Window.orderBy(asc_nulls_last("delay_days"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("n_rows").over(cumulative_window) / F.sum("n_rows").over(
        full_window
    )
    return (
        sales_df.groupBy(delay)
        .agg(count("*").alias("n_rows"))
        .withColumn("loaded_share", cumulative_share)
    )
