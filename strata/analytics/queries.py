"""Entry points that run the analytics queries against a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.analytics import customers, periods, products
from strata.analytics.exports import export_large_sales
from strata.analytics.identity import resolve_identities
from strata.model import CUSTOMERS, PRODUCTS
from strata.silver.queries import build_and_register_silver
from strata.silver.sales import (
    Labels,
    get_current_records,
    get_current_sales,
    get_valid_sales,
)
from strata.sources.dataset import load
from strata.storage.scratch import scratch_databases
from strata.storage.table import Table


def _load_valid_sales(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return get_valid_sales(load(spark, folder, "vendas"), *extra)


def _load_current_sales(spark: SparkSession, folder: str) -> DataFrame:
    return get_current_sales(load(spark, folder, "vendas"))


def customer_totals_of_day(
    spark: SparkSession, folder: str, day: date = date(2026, 6, 1)
) -> DataFrame:
    """Rank customers by descending total spend on ``day``."""
    return customers.get_daily_customer_totals(load(spark, folder, "vendas"), day)


def customer_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's yearly order count, total and average order value.

    The result is written partitioned by year and read back.
    """
    totals = customers.get_yearly_customer_totals(_load_current_sales(spark, folder))
    return Table.scratch(spark).write(totals, "replace", ["ano"]).read()


def customers_with_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered customers with at least one valid sale."""
    customer_dim = get_current_records(CUSTOMERS, load(spark, folder, "clientes"))
    return customers.get_customers_with_purchases(
        customer_dim, _load_valid_sales(spark, folder)
    )


def skewed_customer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join current sales to customer registry addresses, handling skew on the customer key."""
    bronze = load(spark, folder, "vendas")
    registry = load(spark, folder, "clientes_pii")
    return customers.join_customer_address(
        get_current_sales(bronze), registry, skew_from=bronze
    )


def top_purchases_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's three largest and three latest purchases."""
    return customers.get_top_purchases(_load_valid_sales(spark, folder))


def first_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first and last purchase."""
    return customers.get_first_and_last_purchase(
        _load_valid_sales(spark, folder, "canal")
    )


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time between each purchase and the customer's previous and next purchases."""
    return customers.compute_purchase_intervals(_load_valid_sales(spark, folder))


def customer_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase with the customer's running total and three-purchase moving average."""
    return customers.compute_running_totals(_load_valid_sales(spark, folder))


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct buyers."""
    return customers.estimate_monthly_buyers(_load_valid_sales(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the registry accounts that belong to the same person."""
    return resolve_identities(load(spark, folder, "clientes_pii"))


def product_sales_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals for every registered product, including those with no sales."""
    product_dim = get_current_records(PRODUCTS, load(spark, folder, "produtos"))
    return products.compute_sales_coverage(
        product_dim, _load_valid_sales(spark, folder)
    )


def brand_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rank brands by sales count within each category and month."""
    labels = Labels.of_products(load(spark, folder, "produtos"))
    return products.rank_brands(_load_valid_sales(spark, folder), labels)


def product_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's daily revenue and its seven-day moving average."""
    return products.compute_trailing_revenue(_load_valid_sales(spark, folder))


def region_category_of_month(
    spark: SparkSession, folder: str, year: int = 2026, month: int = 7
) -> DataFrame:
    """Build Silver and query revenue by region and category, scanning only one month's files."""
    with scratch_databases(spark, "bronze", "silver") as prefix:
        silver = build_and_register_silver(spark, folder, prefix)
        return periods.get_monthly_revenue_by_region_and_category(
            spark, silver.name, year, month
        )


def value_band_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly revenue share of low-, medium- and high-value sales."""
    return periods.compute_value_band_mix(_load_valid_sales(spark, folder))


def campaign_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales totals for each campaign period."""
    return periods.compute_campaign_totals(
        _load_valid_sales(spark, folder), load(spark, folder, "campanhas")
    )


def large_sales_sorted_export(
    spark: SparkSession, folder: str, threshold: float = 100
) -> DataFrame:
    """Export all sales above ``threshold``, sorted by descending total, and read them back."""
    return export_large_sales(
        _load_current_sales(spark, folder), threshold, Table.scratch(spark)
    ).read()
