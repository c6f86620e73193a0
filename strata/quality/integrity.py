"""Integrity audits: orphaned foreign keys, duplicate keys and source reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    when,
)

from strata.bronze.rows import BronzeRows
from strata.model import CUSTOMERS, PRODUCTS, Entity
from strata.operators.changes import diff_by_key, union_by_name
from strata.operators.joins import lookup_join
from strata.silver.sales import get_current_records, get_current_sales


def summarize_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return a single row counting the child rows with a null, matched or orphaned ``key``.

    Both sides are reduced to one row per key first, so hot keys cannot skew the join.
    """
    parent_keys_df = parent_df.select(key).distinct().withColumn("known", lit(True))
    is_null = col(key).isNull()
    is_orphan = ~is_null & col("known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        child_df.groupBy(key)
        .count()
        .join(parent_keys_df, key, "left")
        .agg(
            count_rows_where(lit(True)).alias("n_rows"),
            count_rows_where(is_null).alias("n_null"),
            count_rows_where(col("known")).alias("n_matched"),
            count_rows_where(is_orphan).alias("n_orphan"),
            count_if(is_orphan).alias("n_orphan_keys"),
        )
    )


def find_orphan_sales(bronze: BronzeRows) -> DataFrame:
    """Return one row per current sale and customer or product ``problem``, with its source file."""
    customers_df = (
        bronze.customers.select("id_cliente").distinct().withColumn("known", lit(True))
    )
    products_df = get_current_records(
        PRODUCTS, bronze.products, ["id_produto", "categoria"]
    ).select("id_produto", col("categoria").isNotNull().alias("has_category"))
    sales_df = get_current_sales(bronze.sales, "arquivo_origem").select(
        "id_venda", "id_cliente", "id_produto", "valor_total", "arquivo_origem"
    )
    joined_df = lookup_join(
        sales_df, customers_df, "id_cliente", skew_from=bronze.sales
    )
    joined_df = lookup_join(
        joined_df, products_df, "id_produto", skew_from=bronze.sales
    )
    customer_problem = when(col("id_cliente").isNull(), "no_customer").when(
        col("known").isNull(), "unknown_customer"
    )
    product_problem = (
        when(col("id_produto").isNull(), "no_product")
        .when(col("has_category").isNull(), "unknown_product")
        .when(~col("has_category"), "no_category")
    )
    problem = explode(array(customer_problem, product_problem)).alias("problem")
    return joined_df.select("id_venda", problem, *sales_df.columns[1:]).dropna(
        subset=["problem"]
    )


def find_duplicate_keys(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Find duplicate keys in Bronze and classify them by ``kind``.

    A ``copy`` has one distinct version. A ``conflict`` has several versions in its latest load, so
    it cannot be resolved by recency. The rest are ``revised``. Each step is a simple aggregation,
    regardless of how often a key repeats.
    """
    key = entity.key
    occurrences_df = bronze.select(key, "ingestao_ts", lit(1).alias("rows"))
    versions_df = bronze.groupBy(*entity.columns).agg(
        F.max("ingestao_ts").alias("ingestao_ts")
    )
    last_seen_df = versions_df.select(key, "ingestao_ts", lit(1).alias("contents"))
    per_load_df = (
        union_by_name([occurrences_df, last_seen_df])
        .groupBy(key, "ingestao_ts")
        .agg(count("rows").alias("rows"), count("contents").alias("contents"))
    )
    duplicate_type = (
        when(F.sum("contents") == 1, "copy")
        .when(max_by("contents", "ingestao_ts") > 1, "conflict")
        .otherwise("revised")
    )
    per_key_df = per_load_df.groupBy(key).agg(
        duplicate_type.alias("kind"),
        F.sum("rows").alias("n_rows"),
        F.sum("contents").alias("n_contents"),
        count("*").alias("n_loads"),
        F.min("ingestao_ts").alias("first_load"),
        F.max("ingestao_ts").alias("last_load"),
    )
    return per_key_df.filter(col("n_rows") > 1)


def reconcile_customers(bronze: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return each customer ID in the lake or registry, with both sides' values and a ``status``."""
    diff_df = diff_by_key(
        get_current_records(CUSTOMERS, bronze), registry_df, [CUSTOMERS.key]
    )
    statuses = {"removed": "only_clientes", "added": "only_pii", "changed": "differs"}
    return diff_df.replace(statuses, subset=["change_type"]).select(
        CUSTOMERS.key,
        col("change_type").alias("status"),
        "before.*",
        col("after.nome").alias("pii_nome"),
        col("after.regiao").alias("pii_regiao"),
    )
