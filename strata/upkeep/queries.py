"""File layout jobs on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strata.functions.times import month_partition_columns
from strata.model import MONTH_COLUMNS
from strata.sources.dataset import load
from strata.storage.table import Table
from strata.upkeep.health import aggregate_per_file


def write_capped_files(
    spark: SparkSession, folder: str, max_rows: int = 1_000_000
) -> DataFrame:
    """Write raw sales by month with at most ``max_rows`` per file, and return partition stats."""
    sales = load(spark, folder, "vendas").withColumns(month_partition_columns())
    table = Table.scratch(spark).write(
        sales, "replace", MONTH_COLUMNS, max_rows_per_file=max_rows
    )
    sale_time_bounds = F.min("data_venda").alias("first_sale"), F.max(
        "data_venda"
    ).alias("last_sale")
    file_stats = aggregate_per_file(table.read(), MONTH_COLUMNS, *sale_time_bounds)
    return file_stats.groupBy(*MONTH_COLUMNS).agg(
        F.sum("file_rows").alias("n_rows"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        count("*").alias("n_files"),
        F.max("file_rows").alias("max_file_rows"),
    )
