"""Sales analytics by month and by campaign."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from strata.functions.money import value_band
from strata.gold.marts import summarize
from strata.model import MONTH_COLUMNS
from strata.operators.joins import range_join
from strata.operators.sequences import with_global_row_number
from strata.silver.sales import with_cents
from strata.storage import catalog


def get_monthly_revenue_by_region_and_category(
    spark: SparkSession, silver_table: str, year: int, month: int
) -> DataFrame:
    """Rank region and category pairs by descending revenue for one month, including invalid sales.

    Partition pruning limits the scan to that month's files.
    """
    group_cols = ["cliente_regiao", "produto_categoria"]
    silver = catalog.read_table(spark, silver_table)
    sales = with_cents(silver.filter((col("ano") == year) & (col("mes") == month)))
    totals = summarize(sales, group_cols, ["receita"])
    ranked = with_global_row_number(totals, [desc_nulls_last("receita"), *group_cols])
    return ranked.withColumn("position", col("position").cast("int"))


def compute_value_band_mix(sales: DataFrame) -> DataFrame:
    """Compute the sales count, revenue and share of monthly revenue per month and value band."""
    band = value_band(col("valor_total")).alias("faixa_valor")
    measures = ["qtd_vendas", "receita", F.sum("cents").alias("cents")]
    share = col("cents") / F.sum("cents").over(Window.partitionBy(*MONTH_COLUMNS))
    band_totals = summarize(sales, [*MONTH_COLUMNS, band], measures)
    return band_totals.withColumn("revenue_share", share).drop("cents")


def compute_campaign_totals(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the sales count, revenue and distinct customers for each campaign period.

    When campaigns overlap, a sale counts in full towards each of them.
    """
    measures = ["qtd_vendas", "receita", "n_customers"]
    campaign_sales = range_join(
        sales.select("data_venda", "id_cliente", "cents"),
        campaigns.select("id_campanha", "inicio", "fim"),
        at="data_venda",
        start="inicio",
        end="fim",
    )
    totals = summarize(campaign_sales, ["id_campanha"], measures)
    campaign_names = campaigns.select("id_campanha", "nome")
    return campaign_names.join(totals, "id_campanha", "left").fillna(0, measures)
