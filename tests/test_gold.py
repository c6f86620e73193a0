"""Tests for Gold tables and exports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strata.analytics.exports import export_large_sales
from strata.errors import MissingInput
from strata.gold.audit import reconcile_by_region
from strata.gold.dashboard import (
    refresh_changed_months,
    rebuild_gold,
    write_gold,
    validate_and_write_gold,
)
from strata.gold.marts import get_measure
from strata.gold.star import UNKNOWN_KEY, Star
from strata.quality.rules import QualityGateError, Rule
from strata.silver.rebuild import write_silver
from strata.silver.sales import get_dimensions, get_valid_sales, with_derived_columns
from strata.silver.updates import merge_corrections
from strata.sources import synthetic
from strata.storage.table import Table
from tests.builders import (
    JULY,
    JUNE,
    MAY,
    make_bronze_df,
    bronze_rows,
    make_customer,
    month,
    make_sale,
)
from tests.compare import rows, values


@pytest.fixture
def bronze(spark):
    june_sales = [
        make_sale(2, quantidade=1, valor_unit=0.01),
        make_sale(3),
        make_sale(4, valor_unit=-1.0),
    ]
    return bronze_rows(
        spark,
        [make_sale(1, data_venda=MAY), *june_sales, make_sale(5, data_venda=JULY)],
    )


@pytest.fixture
def silver(spark, bronze):
    return write_silver(bronze, Table.scratch(spark))


def test_dashboard_aggregates_valid_sales(silver, table):
    june_df = write_gold(silver.read(), table).read(partitions=[month(JUNE)])
    assert rows(june_df) == [("Sul", "Casa", 2026, 6, 20.01, 2, 10.01, JUNE)]
    assert len(table.read().inputFiles()) == 3


def test_incremental_refresh_rewrites_only_changed_months(spark, bronze, silver, table):
    refresh_changed_months(silver, table)
    voided_df = make_bronze_df(spark, [make_sale(5, data_venda=JULY, quantidade=0)])
    merge_corrections(silver, voided_df, get_dimensions(bronze))
    assert values(reconcile_by_region(silver.read(), table.read()), "agrees") == [False]
    refresh_changed_months(silver, refresh_changed_months(silver, table))
    assert values(reconcile_by_region(silver.read(), table.read()), "agrees") == [True]
    assert table.changed_partitions(since=0) == {month(JULY)}
    assert (table.number, table.partitions) == (1, {month(MAY), month(JUNE)})


def test_quality_gate_blocks_or_alerts_on_failure(silver, table, caplog):
    rules = [Rule("positive", "valor_total > 0")]
    with pytest.raises(QualityGateError, match="1 of 5 rows"):
        validate_and_write_gold(silver.read(), table, rules, "block")
    assert not table.refresh().exists
    assert (
        validate_and_write_gold(silver.read(), table, rules, "alert").outcome
        == "alerted"
    )
    assert table.exists and "failed rules: positive" in caplog.text


def test_invalid_parameters_raise_descriptive_errors(spark):
    with pytest.raises(MissingInput, match="gold_path"):
        rebuild_gold(spark, "silver", "")
    with pytest.raises(ValueError, match="choose from receita"):
        get_measure("profit")


def test_surrogate_keys_are_unique_and_stable_across_rebuilds(spark, tmp_path):
    sales = [
        make_sale(n, id_cliente=customer_id)
        for n, customer_id in enumerate([5, 5, 8, 2, 9])
    ]

    def rebuild_and_get_keys(*customer_ids):
        bronze = bronze_rows(
            spark, sales, [make_customer(n, "Ana", "Sul") for n in customer_ids]
        )
        star = Star.at(spark, str(tmp_path)).rebuild(
            get_valid_sales(bronze.sales), get_dimensions(bronze)
        )
        assert "string" not in dict(star.fact.read().dtypes).values()
        return [key for _, key in rows(star.joined().select("id_venda", "cliente_key"))]

    assert rebuild_and_get_keys(5, 8, 8) == [1, 1, 2, UNKNOWN_KEY, UNKNOWN_KEY]
    assert rebuild_and_get_keys(2, 5, 8) == [1, 1, 2, 3, UNKNOWN_KEY]


def test_exported_files_have_sorted_non_overlapping_ranges(
    spark, table, fixed_partitions
):
    export_large_sales(with_derived_columns(synthetic.sales(spark, 5000)), 100, table)
    files = Path(table.path.removeprefix("file:")).rglob("*.parquet")
    ranges = sorted(
        pq.ParquetFile(file).read()["position"].to_pylist() for file in files
    )
    assert len(ranges) > 1
    assert sum(ranges, []) == list(range(1, table.read().count() + 1))
