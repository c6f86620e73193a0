"""Column and key profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    grouping,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from strata.functions.sketches import estimate_distinct_count, build_distinct_sketch
from strata.operators.changes import union_labelled
from strata.operators.ranking import top_n_per_key
from strata.plans.size import limit_task_size
from strata.storage.scratch import materialize


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``n_rows``) per column and value, including nulls.

    ``column_name`` identifies which of ``columns`` holds the value, in its original type. The
    others are null.
    """
    grouped_column_name = coalesce(
        *[when(grouping(name) == 0, name) for name in columns]
    )
    return df.groupingSets([[name] for name in columns], *columns).agg(
        grouped_column_name.alias("column_name"), count("*").alias("n_rows")
    )


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts, and min/max value or string length per column.

    Each column is scanned and aggregated separately, so a task holds only one column's values.
    """
    profiles_df = union_labelled(
        {name: _profile_column(df, name) for name in columns}, "column_name"
    )
    with limit_task_size(df.sparkSession, df.count()):
        return materialize(profiles_df)


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    value = col("value")
    source_type = df.schema[name].dataType

    def cast_or_null(target_type: str, *accepted_types: type) -> Column:
        return (value if isinstance(source_type, accepted_types) else lit(None)).cast(
            target_type
        )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    range_columns = {
        "number": cast_or_null("double", NumericType),
        "time": cast_or_null(
            "timestamp_ntz", DateType, TimestampType, TimestampNTZType
        ),
        "length": length(cast_or_null("string", StringType)),
    }
    counts_df = df.groupBy(col(name).alias("value")).count()
    return counts_df.agg(
        count_rows_where(lit(True)).alias("n_rows"),
        count_rows_where(value.isNull()).alias("n_null"),
        count(value).alias("n_distinct"),
        *[
            agg_fn(column).alias(f"{prefix}_{suffix}")
            for suffix, column in range_columns.items()
            for prefix, agg_fn in (("min", F.min), ("max", F.max))
        ],
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each column's most frequent values, with their row share and ratio to the mean count.

    A high ratio indicates that joining or partitioning by the column would cause data skew.
    """
    counts_df = materialize(value_counts(df, columns))
    per_column_df = counts_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("total"), count("*").alias("n_values")
    )
    top_values_df = top_n_per_key(
        counts_df, ["column_name"], [desc("n_rows"), *columns], top_n
    )
    return top_values_df.join(broadcast(per_column_df), "column_name").select(
        "column_name",
        "position",
        coalesce(*[col(name).cast("string") for name in columns]).alias("key_value"),
        "n_rows",
        (col("n_rows") / col("total")).alias("row_share"),
        (col("n_rows") / (col("total") / col("n_values"))).alias("times_mean"),
    )


def approximate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count for each column."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            estimate_distinct_count(build_distinct_sketch(name)).alias(
                "approx_distinct"
            ),
        )
        for name in columns
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
