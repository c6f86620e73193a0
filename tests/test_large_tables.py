"""Tests that run large-table query plans on small data to check results and shuffle volume."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from strata.bronze.rows import BronzeRows
from strata.model import CUSTOMERS
from strata.plans.size import limit_task_size
from strata.quality.profile import profile, value_counts
from strata.session import get_shuffle_partitions
from strata.silver.history import find_customer_attribute_changes
from strata.silver.rebuild import write_silver
from strata.silver.sales import get_dimensions, build_silver_rows
from strata.silver.updates import merge_corrections, merge_increment
from strata.storage.scratch import materialize
from tests.builders import JUNE, make_bronze_df, bronze_rows, make_customer, make_sale
from tests.compare import assert_dataframes_equal, values
from tests.costs import measure_execution

N_SALES = 6000


@pytest.fixture
def bronze(spark, no_broadcast, monkeypatch):
    """Build a year of skewed sales, half from one customer.

    Some sales have a newer version with a null date and customer.
    """
    monkeypatch.setattr("strata.silver.sales._MIN_TASK_SALES", 100)
    monkeypatch.setattr("strata.silver.edits._LARGE_LOAD_BYTES", 0)
    sales = [
        make_sale(
            n,
            id_cliente=n % 2 * (n % 101),
            data_venda=JUNE.replace(month=1 + n // 7 % 12),
        )
        for n in range(N_SALES)
    ]
    sales += [
        make_sale(n, 2, id_cliente=None, data_venda=None) for n in range(0, N_SALES, 97)
    ] * 2
    source = bronze_rows(
        spark, sales, [make_customer(n, f"Ana {n}", "Sul") for n in range(90)]
    )
    return BronzeRows(
        *map(materialize, (source.sales, source.customers, source.products))
    )


def recompute_silver(bronze):
    return build_silver_rows(bronze.sales, get_dimensions(bronze))


def test_rebuild_shuffles_ids_once_and_sales_once_per_dimension(spark, bronze, table):
    assert (
        measure_execution(spark, lambda: write_silver(bronze, table)).shuffled_rows
        < 3.3 * N_SALES
    )
    assert_dataframes_equal(table.read(), recompute_silver(bronze))
    assert max(values(table.files().groupBy("ano", "mes").count(), "count")) == 2


def test_large_rebuild_preserves_corrections(spark, bronze, table):
    corrections_df = make_bronze_df(
        spark, [make_sale(n, quantidade=1) for n in (0, 1, N_SALES)]
    )
    merge_corrections(
        write_silver(bronze, table), corrections_df, get_dimensions(bronze)
    )
    rebuilt_df = write_silver(bronze, table).read()
    assert rebuilt_df.count() == N_SALES + 1
    assert values(rebuilt_df.filter(col("quantidade") == 1), "id_venda") == [1, N_SALES]


def test_limit_task_size_overrides_and_restores_partition_settings(spark):
    def get_settings():
        return get_shuffle_partitions(spark), spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )

    original_settings = get_settings()
    with limit_task_size(spark, 500_000_000):
        assert get_settings() == (500, str(32 << 20))
    assert get_settings() == original_settings


def test_profile_limits_memory_to_one_column_at_a_time(spark):
    columns = list("abcdef")
    df = materialize(
        spark.range(200_000, numPartitions=1).select(*map(col("id").alias, columns))
    )
    all_columns_memory = measure_execution(
        spark, value_counts(df, columns).count
    ).task_memory
    assert (
        measure_execution(spark, lambda: profile(df, columns).collect()).task_memory
        < all_columns_memory / 2
    )


def test_large_batch_is_not_reshuffled_after_dimension_joins(spark, bronze, table):
    def merge_batch(condition):
        merge_increment(
            table, get_dimensions(bronze), {"vendas": bronze.sales.filter(condition)}
        )

    merge_batch("id_venda < 300 AND data_venda IS NOT NULL")
    # Full rows are shuffled for the two dimension joins; three more shuffles carry only IDs.
    assert (
        measure_execution(spark, lambda: merge_batch("true")).shuffled_rows
        < 6 * N_SALES
    )
    assert_dataframes_equal(table.read(), recompute_silver(bronze))


def test_change_detection_compares_only_sales_of_updated_customers(
    spark, bronze, table
):
    customer_update_df = make_bronze_df(
        spark, [make_customer(7, "Ana 7", "Norte", loaded=2)], CUSTOMERS
    )
    dimensions = get_dimensions(
        replace(bronze, customers=bronze.customers.union(customer_update_df))
    )
    merge_increment(
        write_silver(bronze, table), dimensions, {"clientes": customer_update_df}
    )
    assert (
        measure_execution(
            spark, find_customer_attribute_changes(table, since=0).collect
        ).shuffled_rows
        < N_SALES / 2
    )
    expected_ids = [n for n in range(1, N_SALES, 2) if n % 101 == 7 and n % 97]
    assert (
        values(find_customer_attribute_changes(table, since=0), "id_venda")
        == expected_ids
    )
