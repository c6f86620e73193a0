"""Version history and change reports for sales tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from strata.functions.money import line_total_cents, to_amount
from strata.model import MONTH_COLUMNS, SALES
from strata.operators.changes import diff_by_key, union_labelled, upsert
from strata.operators.joins import lookup_join, bloom_prefilter
from strata.plans.size import broadcast_if_small
from strata.silver.sales import LOADED_COLUMNS, get_current_records, with_cents
from strata.storage.history import read_version
from strata.storage.layout import is_in_partitions
from strata.storage.table import Table


def _valid_revenue(condition: Column) -> Column:
    return to_amount(
        F.sum(when(condition & col("is_valid"), col("cents")).otherwise(0))
    )


def _read_versions(sales: Table, versions: Iterable[int]) -> DataFrame:
    return with_cents(
        union_labelled({n: read_version(sales, n) for n in versions}, "version")
    )


def summarize_months_by_version(sales: Table) -> DataFrame:
    """Return the row count, valid row count and revenue per table version and month."""
    versions_df = _read_versions(sales, range(sales.number + 1))
    return versions_df.groupBy("version", *MONTH_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_if("is_valid").alias("n_valid"),
        _valid_revenue(lit(True)).alias("receita"),
    )


def compare_monthly_totals(sales: Table, since: int) -> DataFrame:
    """Compare monthly row counts and revenue between version ``since`` and the current version."""
    current_version = sales.number
    is_before = col("version") == since
    is_after = col("version") == current_version
    return (
        _read_versions(sales, [since, current_version])
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count_if(is_before).alias("n_before"),
            count_if(is_after).alias("n_after"),
            _valid_revenue(is_before).alias("receita_before"),
            _valid_revenue(is_after).alias("receita_after"),
        )
    )


def find_customer_attribute_changes(silver: Table, since: int) -> DataFrame:
    """Return old and new customer name and region for sales where either changed after ``since``.

    Only customers with multiple name/region combinations can be affected, so the diff is limited
    to their sales.
    """
    partition_filter = is_in_partitions(MONTH_COLUMNS, silver.changed_partitions(since))
    columns = ["id_venda", "id_cliente", "cliente_nome", "cliente_regiao"]
    before, after = (
        read_version(silver, n).filter(partition_filter).select(*columns)
        for n in (since, silver.number)
    )
    customer_attributes = before.union(after).drop("id_venda").distinct()
    changed_customers = (
        customer_attributes.groupBy("id_cliente").count().filter("count > 1")
    )
    before, after = (
        bloom_prefilter(df, changed_customers, "id_cliente", fine=True)
        for df in (before, after)
    )
    changes = diff_by_key(before, after, ["id_venda", "id_cliente"])
    return changes.filter(col("change_type") == "changed").select(
        "id_venda",
        "id_cliente",
        col("before.cliente_nome").alias("old_nome"),
        col("before.cliente_regiao").alias("old_regiao"),
        "after.*",
    )


def build_change_report(
    bronze: DataFrame, corrections: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Report the sales that corrections, then deletions by sale ID, would insert, update or delete.

    Only IDs in ``corrections`` or ``deletions`` can change, so others are dropped before the diff.
    """
    join_keys = [SALES.key]
    deleted_ids = deletions.select(*join_keys).dropna().distinct()
    affected_ids = (
        corrections.select(*join_keys)
        .union(deletions.select(*join_keys))
        .dropna()
        .distinct()
    )
    before = get_current_records(
        SALES,
        lookup_join(
            bronze.select(*LOADED_COLUMNS), affected_ids, join_keys, "left_semi"
        ),
    )
    corrected = upsert(before, get_current_records(SALES, corrections), join_keys)
    after = corrected.join(broadcast_if_small(deleted_ids), join_keys, "left_anti")

    def compute_line_total(side: str) -> Column:
        cents = line_total_cents(col(f"{side}.quantidade"), col(f"{side}.valor_unit"))
        return to_amount(cents).alias(f"total_{side}")

    changes = diff_by_key(before, after, join_keys).filter(col("change_type") != "same")
    return changes.select(
        *join_keys,
        "change_type",
        "changed_columns",
        compute_line_total("before"),
        compute_line_total("after"),
    )
