"""Revenue net of returns, by product category and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from strata.functions.money import to_amount, to_cents
from strata.gold.marts import summarize
from strata.model import MONTH_COLUMNS
from strata.session import run_concurrently
from strata.silver.returns import clean_returns
from strata.silver.sales import Labels, get_valid_sales, with_cents
from strata.storage.layout import as_given
from strata.storage.table import Table


def compute_net_revenue(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Subtract cleaned returns from revenue in the month of the original sale.

    Returns are aggregated per sale first, so the join is one-to-one and cannot duplicate sales.
    """
    refunds = returns.groupBy("id_venda").agg(
        F.sum(to_cents(col("valor_devolvido"))).alias("refunded")
    )
    refunded_cents = coalesce(F.sum("refunded"), lit(0))
    return summarize(
        with_cents(sales).join(refunds, "id_venda", "left"),
        ["produto_categoria", *MONTH_COLUMNS],
        [
            "receita",
            "qtd_vendas",
            count("refunded").alias("n_returned"),
            to_amount(refunded_cents).alias("valor_devolvido"),
            to_amount(F.sum("cents") - refunded_cents).alias("receita_liquida"),
        ],
    )


def build_net_revenue(
    sales: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    silver_root: str,
    gold: Table,
) -> Table:
    """Clean Bronze sales and returns concurrently, and overwrite ``gold`` once both are written."""
    enriched_sales = Labels.of_products(products).attach(
        get_valid_sales(sales), skew_from=sales
    )
    cleaned_sales = enriched_sales.select(
        "id_venda", "produto_categoria", "valor_total", *MONTH_COLUMNS
    )
    silver_sales = Table(gold.spark, f"{silver_root}/vendas_validas")
    silver_returns = Table(gold.spark, f"{silver_root}/devolucoes")
    run_concurrently(
        gold.spark,
        [
            lambda: silver_sales.write(cleaned_sales, "replace", MONTH_COLUMNS),
            lambda: silver_returns.write(
                clean_returns(returns), "replace", layout=as_given
            ),
        ],
    )
    return gold.write(
        compute_net_revenue(silver_sales.read(), silver_returns.read()),
        "replace",
        MONTH_COLUMNS,
    )
