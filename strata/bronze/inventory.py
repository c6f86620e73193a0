"""Post-load profiling of a Bronze table by source file, column and load date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from strata.functions.columns import quoted
from strata.model import AUDIT_SCHEMA
from strata.sources.csv_files import unescape_column_name


def profile_by_file(bronze: DataFrame, key: str) -> DataFrame:
    """Count rows, null keys and distinct keys per source file and batch."""
    key_col = col(key) if key in bronze.columns else lit(None)
    return bronze.groupBy("arquivo_origem", "dt_landing", "batch_id").agg(
        count("*").alias("n_rows"),
        count_if(key_col.isNull()).alias("n_no_key"),
        count_distinct(key_col).alias("n_keys"),
    )


def profile_by_column(bronze: DataFrame) -> DataFrame:
    """Count non-null and distinct values per source column.

    Also returns the first and last landing dates with a non-null value, which show when the source
    started or stopped sending the column.
    """
    source_cols = [
        name
        for name in bronze.columns
        if name not in (*AUDIT_SCHEMA.fieldNames(), "dt_landing")
    ]
    values = array(*[col(quoted(name)) for name in source_cols]).cast("array<string>")
    names = lit([unescape_column_name(name) for name in source_cols]).cast(
        "array<string>"
    )
    populated_date = when(col("value").isNotNull(), col("dt_landing"))
    return (
        bronze.select("dt_landing", posexplode(values).alias("column_name", "value"))
        .groupBy("column_name")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_filled"),
            count_distinct("value").alias("n_distinct"),
            F.min(populated_date).alias("first_dt"),
            F.max(populated_date).alias("last_dt"),
        )
        .withColumn("column_name", get(names, "column_name"))
    )


def profile_by_load_date(bronze: DataFrame) -> DataFrame:
    """Count rows and source files per partition, and list the table's sorted column names."""
    return bronze.groupBy("dt_ingestao").agg(
        count("*").alias("n_rows"),
        count_distinct("arquivo_origem").alias("n_source_files"),
        lit(",".join(sorted(bronze.columns))).alias("column_names"),
    )
