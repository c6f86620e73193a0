"""Skew-resistant customer analytics. No query shuffles all of a customer's sales to one task."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_last,
    explode,
    hll_union_agg,
    lag,
    lead,
    lit,
    trim,
    when,
)

from strata.functions.money import to_amount
from strata.functions.sketches import estimate_distinct_count, build_distinct_sketch
from strata.functions.times import seconds_between
from strata.gold.marts import get_measure, summarize
from strata.model import MONTH_COLUMNS
from strata.operators.joins import lookup_join
from strata.operators.ranking import first_and_last, top_n_per_key
from strata.operators.sequences import with_window_columns, with_global_row_number
from strata.silver.sales import filter_current_sales

PURCHASE_ORDER = ("data_venda", "id_venda")


def get_daily_customer_totals(bronze: DataFrame, day: date) -> DataFrame:
    """Rank customers by descending total spend on ``day``, including invalid sales."""
    start = lit(day).cast("timestamp_ntz")
    sale_ts = col("data_venda")
    sales = filter_current_sales(
        bronze, (sale_ts >= start) & (sale_ts < start + timedelta(days=1))
    )
    totals = summarize(sales, ["id_cliente"], [get_measure("receita", "total")])
    return with_global_row_number(
        totals, [desc_nulls_last("total"), asc_nulls_last("id_cliente")]
    )


def get_yearly_customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer and year.

    Returns the order count, priced order count, total, average order value and last sale timestamp.
    """
    measures = [
        get_measure("qtd_vendas", "qtd_pedidos"),
        "n_priced",
        get_measure("receita", "total"),
    ]
    return summarize(
        sales, ["id_cliente", "ano"], [*measures, "ticket_medio", "ultima_venda"]
    )


def get_customers_with_purchases(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the customers with at least one row in ``sales``."""
    return customers.join(
        sales.select("id_cliente").distinct(), "id_cliente", "left_semi"
    )


def join_customer_address(
    sales: DataFrame, registry: DataFrame, skew_from: DataFrame | None = None
) -> DataFrame:
    """Inner join sales to the customer registry to add the customer's region and city."""
    columns = ["id_venda", "id_cliente", "data_venda", "valor_total"]
    addresses = registry.select("id_cliente", "regiao", "cidade")
    matched = lookup_join(
        sales.select(*columns), addresses, "id_cliente", "inner", skew_from=skew_from
    )
    return matched.select(*columns, "regiao", "cidade")


def get_top_purchases(sales: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer's ``n`` largest and ``n`` latest sales, breaking ties by lowest id."""
    columns = ["id_venda", "data_venda", "valor_total"]
    criterion = explode(lit(["largest", "latest"])).alias("criterion")
    by_value = col("criterion") == "largest"
    order_by = [
        when(by_value, col("valor_total")).desc(),
        when(~by_value, col("data_venda")).desc(),
        "id_venda",
    ]
    exploded = sales.select("id_cliente", criterion, *columns)
    top_purchases = top_n_per_key(exploded, ["id_cliente", "criterion"], order_by, n)
    return top_purchases.select("id_cliente", "criterion", "position", *columns)


def get_first_and_last_purchase(sales: DataFrame) -> DataFrame:
    """Return each customer's purchase count with their first and last purchase.

    Both purchases include the id, timestamp, channel and total.
    """
    purchases = sales.select(
        "id_cliente",
        "id_venda",
        "data_venda",
        trim("canal").alias("canal"),
        "valor_total",
    )
    return first_and_last(
        purchases, ["id_cliente"], PURCHASE_ORDER, count_as="qtd_vendas"
    )


def compute_purchase_intervals(sales: DataFrame) -> DataFrame:
    """For each sale, return the customer's previous and next sale and the gaps in whole seconds."""
    sale_ts = col("data_venda")

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_id_venda": lag("id_venda").over(window),
            "next_id_venda": lead("id_venda").over(window),
            "seconds_since_prev": seconds_between(lag(sale_ts).over(window), sale_ts),
            "seconds_to_next": seconds_between(sale_ts, lead(sale_ts).over(window)),
        }

    purchases = sales.select("id_venda", "id_cliente", "data_venda")
    return with_window_columns(
        purchases,
        ["id_cliente"],
        PURCHASE_ORDER,
        nearby=build_lag_lead_columns,
        before=1,
        after=1,
    )


def compute_running_totals(sales: DataFrame, window_size: int = 3) -> DataFrame:
    """Compute each purchase's sequence number, running total and moving average per customer.

    The moving average covers the last ``window_size`` purchases, including the current one.
    """

    def build_moving_average(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent_cents": avg("cents").over(window.rowsBetween(1 - window_size, 0))
        }

    return with_window_columns(
        sales.select("id_venda", "id_cliente", "data_venda", "cents"),
        ["id_cliente"],
        PURCHASE_ORDER,
        running={"purchase_number": lit(1), "running_cents": col("cents")},
        nearby=build_moving_average,
        before=window_size - 1,
    ).select(
        "id_venda",
        "id_cliente",
        "purchase_number",
        to_amount(col("cents")).alias("valor_total"),
        to_amount(col("running_cents")).alias("running_total"),
        to_amount(col("recent_cents")).alias("moving_average"),
    )


def estimate_monthly_buyers(sales: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct buyers.

    Sales are aggregated to one HyperLogLog sketch per month, so the unpartitioned window only
    has to merge those sketches in calendar order.
    """
    sketch = build_distinct_sketch("id_cliente").alias("sketch")
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(*MONTH_COLUMNS))
    return summarize(sales, MONTH_COLUMNS, ["qtd_vendas", sketch]).select(
        *MONTH_COLUMNS,
        "qtd_vendas",
        estimate_distinct_count(col("sketch")).alias("approx_customers"),
        estimate_distinct_count(cumulative_sketch).alias("approx_customers_to_date"),
    )
