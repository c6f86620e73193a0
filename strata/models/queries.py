"""Entry points that fit each model to the data in a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.bronze.rows import BronzeRows
from strata.models.forecast import forecast_revenue
from strata.models.repurchase import score_repurchase
from strata.models.segments import segment_customers
from strata.silver.sales import get_dimensions, get_valid_sales, join_dimensions
from strata.sources.dataset import load
from strata.storage.table import Table


def customer_segments(
    spark: SparkSession, folder: str, today: date = date(2026, 7, 21)
) -> DataFrame:
    """Write and return a Gold table that assigns each buyer to one of five segments."""
    segments = segment_customers(get_valid_sales(load(spark, folder, "vendas")), today)
    return Table.scratch(spark).write(segments, "replace").read()


def repurchase_scores(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 6, 1)
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the month from ``cutoff``."""
    return score_repurchase(get_valid_sales(load(spark, folder, "vendas")), cutoff)


def region_revenue_forecast(
    spark: SparkSession, folder: str, first_day: date = date(2026, 7, 21)
) -> DataFrame:
    """Forecast two weeks of daily revenue per region and category."""
    bronze = BronzeRows.from_dataset(spark, folder)
    sales = join_dimensions(
        get_valid_sales(bronze.sales), get_dimensions(bronze), bronze.sales
    )
    return forecast_revenue(sales, ["cliente_regiao", "produto_categoria"], first_day)
