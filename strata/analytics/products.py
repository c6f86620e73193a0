"""Product analytics. Sales are pre-aggregated by product before any join or window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_date

from strata.functions.money import to_amount
from strata.gold.marts import summarize
from strata.model import MONTH_COLUMNS
from strata.operators.ranking import with_ranks
from strata.silver.sales import Labels


def compute_sales_coverage(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return every product with its sales count, units and revenue, all 0 if it has no sales."""
    measures = ["qtd_vendas", "n_units", "receita"]
    totals = summarize(sales, ["id_produto"], [*measures, "ultima_venda"])
    coverage = totals.join(products, "id_produto", "right").fillna(0, measures)
    return coverage.select(*products.columns, *measures, "ultima_venda")


def rank_brands(sales: DataFrame, products: Labels) -> DataFrame:
    """Rank brands by sales count within each month and category. Ties share a rank."""
    partition_cols = [*MONTH_COLUMNS, "produto_categoria"]
    totals = summarize(
        sales,
        [*MONTH_COLUMNS, "id_produto"],
        ["qtd_vendas", F.sum("cents").alias("cents")],
    )
    branded_products = products.rows.dropna(subset=["produto_marca"]).fillna(
        products.defaults
    )
    brands = summarize(
        totals.join(branded_products, "id_produto"),
        [*partition_cols, "produto_marca"],
        [F.sum("qtd_vendas").alias("qtd_vendas"), "receita"],
    )
    return with_ranks(
        brands, partition_cols, [desc("qtd_vendas")], "sales_rank", "sales_tier"
    )


def compute_trailing_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    """Compute each product's daily revenue and its trailing average over ``days`` calendar days.

    Days without sales produce no row and count as 0 in the average.
    """
    product_sales = sales.dropna(subset=["id_produto"])
    daily_totals = summarize(
        product_sales, ["id_produto", "dt"], [F.sum("cents").alias("cents")]
    )
    window = (
        Window.partitionBy("id_produto")
        .orderBy(unix_date("dt"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        "id_produto",
        "dt",
        to_amount(col("cents")).alias("receita"),
        (to_amount(F.sum("cents").over(window)) / days).alias(f"average_{days}d"),
        count("*").over(window).cast("int").alias(f"active_days_{days}d"),
    )
