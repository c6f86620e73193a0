"""Tests that lake-wide reconciliation, checks and reports are exact without shuffling every sale."""

import pytest
from pyspark.sql.functions import lit

from strata.functions.bitmaps import has_duplicates
from strata.gold.dashboard import write_gold
from strata.lake.accounts import reconcile_row_counts
from strata.lake.chain import Lake
from strata.model import ENTITIES
from strata.quality.rules import SALES_RULES, QualityGateError, unique
from strata.session import create_local_dataframe
from strata.silver.rebuild import write_silver
from strata.upkeep.scan_costs import compare_revenue_scan_costs
from tests.builders import JUNE, make_bronze_df, make_sale
from tests.compare import rows, values
from tests.costs import measure_execution

IDS = [*range(-100, 6000), -(2**63), 2**63 - 1]
MOVED_IDS = IDS[::50]


@pytest.fixture
def lake(spark, tmp_path, prefix):
    """Build a lake with a year of sales, some with a newer version dated in the next month."""
    lake = Lake(spark, str(tmp_path), prefix)
    for entity in ENTITIES:
        lake.bronze(entity).create(entity.bronze_schema)
        lake.keyless(entity).create(entity.bronze_schema)
    sales = [make_sale(n, data_venda=JUNE.replace(month=1 + n % 12)) for n in IDS]
    sales += [
        make_sale(n, 2, data_venda=JUNE.replace(month=1 + (n + 1) % 12))
        for n in MOVED_IDS
    ]
    lake.bronze().write(make_bronze_df(spark, sales), "append")
    return lake


def ids(spark, sale_ids):
    return create_local_dataframe(spark, zip(sale_ids), "id_venda bigint")


def test_row_count_reconciliation_avoids_full_shuffle(spark, lake):
    lake.quarantine().write(ids(spark, [-65, -1, 63, 64, 2**63 - 1]), "replace")
    reconciliation_df = reconcile_row_counts(lake, ids(spark, [-1, 0, 63, -(2**63)]))
    results = []
    assert (
        measure_execution(
            spark, lambda: results.extend(rows(reconciliation_df))
        ).shuffled_rows
        < len(IDS) / 10
    )
    assert results[-1] == (
        "vendas",
        len(IDS + MOVED_IDS),
        0,
        5,
        len(IDS) - 5,
        len(MOVED_IDS),
        3,
        2,
    )


def test_silver_duplicate_check_avoids_full_shuffle(spark, lake):
    silver = write_silver(lake.bronze_rows(), lake.silver())
    metrics = measure_execution(spark, lambda: lake._check_silver(SALES_RULES, "alert"))
    assert 0 < metrics.shuffled_rows < len(IDS) / 5
    silver.write(
        silver.read().filter("id_venda = 63").withColumn("mes", lit(12)), "append"
    )
    with pytest.raises(QualityGateError, match=f"^2 of {len(IDS) + 1} rows"):
        lake._check_silver([unique("id_unique", "id_venda")], "block")


def test_has_duplicates_flags_only_equal_ids(spark):
    distinct_ids = [None, -(2**63), -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    assert not has_duplicates(ids(spark, distinct_ids), "id_venda")
    assert all(
        has_duplicates(ids(spark, [*distinct_ids, n]), "id_venda")
        for n in (None, -1, 64)
    )


def test_monthly_bronze_revenue_shuffles_only_sales_with_version_in_month(spark, lake):
    bronze, revenues = lake.bronze_rows(), []
    silver_df = write_silver(bronze, lake.silver()).read()
    gold_df = write_gold(silver_df, lake.gold()).read()
    report_df = compare_revenue_scan_costs(
        bronze.sales, silver_df, gold_df, JUNE.year, 5
    )
    metrics = measure_execution(
        spark, lambda: revenues.extend(values(report_df, "receita"))
    )
    assert metrics.shuffled_rows < len(IDS) / 4
    assert revenues == [revenues[0]] * 4 and revenues[0] > 0
