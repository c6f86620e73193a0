"""Tests for catalog discovery, relational sources and synthetic data."""

import json

import pytest
from strata.errors import MissingInput
from strata.model import ENTITIES
from strata.privacy.discovery import find_personal_data
from strata.quality.schemas import diff_schemas
from strata.session import create_local_dataframe
from strata.sources import synthetic
from strata.sources.dataset import load
from strata.sources.discovery import discover_tables
from strata.storage.layout import write_parquet
from strata.storage.table import Table
from tests.compare import assert_dataframes_equal, rows, values


def test_discovery_picks_up_new_partitions_and_columns(spark, tmp_path, prefix):
    def append_and_discover(record, schema):
        df = create_local_dataframe(spark, [record], f"{schema}, ano int, mes int")
        write_parquet(df, f"{tmp_path}/plain", ["ano", "mes"], append=True)
        return discover_tables(spark, str(tmp_path), f"{prefix}_bronze")

    for n_rows in (5, 1):
        Table(spark, f"{tmp_path}/written").write(spark.range(n_rows), "replace")
    plain_table, versioned_table = append_and_discover((1, 2026, 6), "a bigint")
    assert append_and_discover((2, "x", 2026, 7), "a bigint, b string") == [
        plain_table,
        versioned_table,
    ]
    assert rows(spark.table(plain_table)) == [(1, None, 2026, 6), (2, "x", 2026, 7)]
    assert rows(spark.table(versioned_table)) == [(0,)]


def test_discovery_ignores_uncommitted_initial_write(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/_vendas/staged/0")
    with pytest.raises(MissingInput, match="no tables in"):
        discover_tables(spark, str(tmp_path), "unused")


def test_synthetic_tables_match_model_and_are_deterministic_per_seed(spark):
    sales = synthetic.sales(spark)
    products = synthetic.products(spark)
    for entity, df in zip(
        ENTITIES, (sales, synthetic.customers(spark), products), strict=True
    ):
        assert diff_schemas(df.schema, entity.schema) == []
    assert all(
        brand in synthetic.BRANDS[category] for _, category, brand in rows(products)
    )
    assert set(values(sales, "id_cliente")) == set(range(1, 101))
    assert_dataframes_equal(
        sales, synthetic.sales(spark, 3000).filter("id_venda <= 2000")
    )
    assert rows(sales) != rows(synthetic.sales(spark, seed=1))


def test_faults_are_injected_at_configured_rates(spark):
    dirty_df = synthetic.inject_faults(synthetic.sales(spark, 100_000), 0.02)
    total, *fault_counts = dirty_df.selectExpr(
        "count(*)",
        "count_if(valor_unit < 0)",
        "count_if(valor_unit IS NULL)",
        "count_if(id_cliente IS NULL)",
        "count(*) - count(DISTINCT id_venda)",
    ).first()
    assert total == 100_001
    assert fault_counts == pytest.approx([2000, 1000, 1000, 1000], rel=0.12)


def test_synthetic_pii_is_detected(spark):
    pii_report = find_personal_data(
        synthetic.with_personal_data(synthetic.customers(spark))
    )
    assert rows(pii_report.filter("n_hits > 0").drop("n_values")) == [
        ("cpf", "cpf", 100),
        ("email", "email", 100),
        ("telefone", "phone", 100),
    ]
