"""Test Silver business rules and that every update path matches a full rebuild."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from strata.bronze.rows import BronzeRows
from strata.bronze.watermarks import read_watermarks
from strata.errors import MissingInput
from strata.model import ENTITIES
from strata.session import create_local_dataframe
from strata.silver.history import (
    compare_monthly_totals,
    find_customer_attribute_changes,
)
from strata.silver.rebuild import rebuild_silver, write_silver
from strata.silver.sales import get_dimensions, build_silver_rows
from strata.silver.updates import (
    backfill,
    load_since_watermark,
    delete_requested,
    merge_corrections,
    merge_increment,
)
from strata.storage.history import read_version
from strata.storage.table import Table
from tests.builders import (
    JULY,
    JUNE,
    MAY,
    make_bronze_df,
    bronze_rows,
    make_customer,
    month,
    load_timestamp,
    make_product,
    make_sale,
)
from tests.compare import assert_dataframes_equal, read_by_path, rows, values


def recompute_silver(bronze):
    return build_silver_rows(bronze.sales, get_dimensions(bronze))


def test_is_valid_is_never_null(spark, table, caplog):
    invalid = [{"valor_unit": price} for price in (None, 0.0, -1.0)]
    invalid += [{"quantidade": None}, {"id_cliente": None}, {"data_venda": None}]
    valid = [
        {"id_cliente": 99},
        {"id_produto": None},
        {"quantidade": -1, "valor_unit": -1.0},
    ]
    sales = [make_sale(n, **overrides) for n, overrides in enumerate(invalid + valid)]
    with caplog.at_level(logging.INFO, "strata"):
        stored = write_silver(bronze_rows(spark, sales * 2), table).read()
    flags = [flag for _, flag in rows(stored.select("id_venda", "is_valid"))]
    assert flags == [False] * len(invalid) + [True] * len(valid)
    assert table.partitions == {month(JUNE), (None, None)}
    assert "read 18 rows, wrote 9 sales, 6 of them invalid" in caplog.text


def test_enrichment_uses_latest_dimension_rows_without_duplicating_sales(
    spark, either_join
):
    bronze = bronze_rows(
        spark,
        [
            make_sale(1, canal=" app "),
            make_sale(2, id_cliente=9, id_produto=9, canal=None),
        ],
        [make_customer(1, "Ana", "Sul"), make_customer(1, "Ana B", None, loaded=2)],
        [make_product(1, "Casa", "Lar"), make_product(1, "Casa", "Lar")],
    )
    columns = [
        "canal",
        "cliente_nome",
        "cliente_regiao",
        "produto_categoria",
        "produto_marca",
    ]
    assert rows(recompute_silver(bronze).select(columns)) == [
        (None, None, "NAO_INFORMADO", "SEM_CATEGORIA", None),
        ("app", "Ana B", "NAO_INFORMADO", "Casa", "Lar"),
    ]


def test_rebuild_reports_missing_inputs(spark, table, prefix):
    with pytest.raises(MissingInput, match="bronze_db"):
        rebuild_silver(spark, "", table.path)
    with pytest.raises(MissingInput, match="_bronze.vendas"):
        rebuild_silver(spark, f"{prefix}_bronze", table.path)


def test_out_of_order_increments_match_full_rebuild(
    spark, table, awkward_data, either_join
):
    bronze = BronzeRows.from_dataset(spark, awkward_data)

    def select_buckets(entity, first, last):
        df = bronze.of(entity)
        return df.filter(pmod(xxhash64(*df.columns), lit(3)).between(first, last))

    for step in range(3):
        cumulative_bronze = BronzeRows(
            *(select_buckets(entity, 0, step) for entity in ENTITIES)
        )
        merge_increment(
            table,
            get_dimensions(cumulative_bronze),
            {e.name: select_buckets(e, step, step) for e in ENTITIES},
        )
        assert_dataframes_equal(table.read(), recompute_silver(cumulative_bronze))


def test_merge_breaks_ties_on_raw_channel_value(spark, table):
    bronze = bronze_rows(spark, [make_sale(1, canal=" web")])
    write_silver(bronze, table)
    merge_increment(
        table,
        get_dimensions(bronze),
        {"vendas": make_bronze_df(spark, [make_sale(1, canal="app")])},
    )
    assert values(table.read(), "canal") == ["app"]


def test_incremental_load_rewrites_only_changed_partitions(spark, table):
    control_table = Table.scratch(spark)
    initial_sales = [
        make_sale(1, data_venda=MAY),
        make_sale(2),
        make_sale(3, data_venda=None),
    ]
    load_since_watermark(table, bronze_rows(spark, initial_sales), control_table)
    bronze = bronze_rows(
        spark,
        [*initial_sales, *(make_sale(n, loaded=2, data_venda=JULY) for n in (2, 3))],
    )
    assert load_since_watermark(table, bronze, control_table) == {
        month(JUNE),
        month(JULY),
        (None, None),
    }
    assert load_since_watermark(table, bronze, control_table) == set()
    assert table.partitions == {month(MAY), month(JULY)}
    assert read_watermarks(control_table) == {
        "vendas": load_timestamp(2),
        "clientes": load_timestamp(1),
        "produtos": load_timestamp(1),
    }
    assert_dataframes_equal(table.read(), recompute_silver(bronze))


def test_retry_after_failure_before_watermark_commit_is_noop(spark, table):
    bronze = bronze_rows(spark, [make_sale(1), make_sale(1, loaded=2, quantidade=3)])
    write_silver(bronze, table)
    assert load_since_watermark(table, bronze, control=Table.scratch(spark)) == set()
    assert table.number == 0


def test_incremental_load_updates_sales_only_for_changed_customers(spark, table):
    sales = [
        make_sale(1, data_venda=MAY),
        make_sale(2, id_cliente=2),
        make_sale(3, id_cliente=3),
    ]
    customers = [make_customer(1, "Ana", "Sul"), make_customer(2, "Bia", "Sul")]
    changes = [(1, "Ana", "Sul"), (2, "Bia", None), (3, "Cal", "Sul")]
    customer_updates = [make_customer(*row, loaded=2) for row in changes]
    control_table = Table.scratch(spark)
    load_since_watermark(table, bronze_rows(spark, sales, customers), control_table)
    assert load_since_watermark(
        table, bronze_rows(spark, sales, customers + customer_updates), control_table
    ) == {month(JUNE)}
    assert rows(find_customer_attribute_changes(table, since=0)) == [
        (2, 2, "Bia", "Sul", "Bia", "NAO_INFORMADO"),
        (3, 3, None, "NAO_INFORMADO", "Cal", "Sul"),
    ]


def test_backfill_does_not_overwrite_newer_versions(spark, table):
    newer_sales = [make_sale(1, loaded=5, quantidade=5)]
    backfill_sales = [
        make_sale(1, loaded=2, data_venda=JULY),
        make_sale(2, loaded=3, data_venda=MAY),
    ]
    write_silver(bronze_rows(spark, newer_sales), table)
    bronze = bronze_rows(spark, [*newer_sales, *backfill_sales, make_sale(3, loaded=4)])
    assert backfill(table, bronze, date(2026, 8, 2), date(2026, 8, 3)) == {month(MAY)}
    assert rows(compare_monthly_totals(table, since=0)) == [
        (2026, 5, 0, 1, 0.0, 20.0),
        (2026, 6, 1, 1, 50.0, 50.0),
    ]
    with pytest.raises(ValueError, match="before its start"):
        backfill(table, bronze, date(2026, 8, 3), date(2026, 8, 2))


def test_correction_overwrites_sale_with_newer_load_timestamp(spark, table):
    bronze = bronze_rows(spark, [make_sale(1, loaded=5)])
    corrections = make_bronze_df(
        spark, [make_sale(1, loaded=1), make_sale(1, loaded=2, id_cliente=None)]
    )
    merge_corrections(write_silver(bronze, table), corrections, get_dimensions(bronze))
    assert rows(table.read().select("cliente_regiao", "is_valid")) == [
        ("NAO_INFORMADO", False)
    ]
    assert values(read_version(table, 0), "is_valid") == [True]


def test_reprocessing_preserves_deletions_and_corrections(spark, table, either_join):
    sales = [
        make_sale(1),
        make_sale(2),
        make_sale(3),
        make_sale(3, loaded=2, id_cliente=7),
        make_sale(4, quantidade=9),
    ]
    bronze = bronze_rows(spark, sales)
    requests = create_local_dataframe(
        spark, [(2, None), (None, 7)], "id_venda bigint, id_cliente bigint"
    )
    corrections = make_bronze_df(
        spark, [make_sale(2, loaded=3), make_sale(4, quantidade=1), make_sale(5)]
    )
    delete_requested(write_silver(bronze, table), requests)
    for reprocess in (
        lambda: merge_corrections(table, corrections, get_dimensions(bronze)),
        lambda: backfill(table, bronze, date(2026, 8, 1), date(2026, 8, 1)),
        lambda: load_since_watermark(table, bronze, Table.scratch(spark), ENTITIES[:1]),
        lambda: write_silver(bronze, table),
    ):
        reprocess()
        assert rows(read_by_path(table).select("id_venda", "quantidade")) == [
            (1, 2),
            (4, 1),
            (5, 2),
        ]

    newer_sales = [
        make_sale(1, loaded=4, id_cliente=7),
        make_sale(3, loaded=4),
        make_sale(4, loaded=4, quantidade=3),
    ]
    backfill(
        table,
        bronze_rows(spark, sales + newer_sales),
        date(2026, 8, 4),
        date(2026, 8, 4),
    )
    assert rows(read_by_path(table).select("id_venda", "quantidade")) == [
        (3, 2),
        (4, 3),
        (5, 2),
    ]


def test_rounding_applies_to_total_not_unit_price(spark):
    prices = [(10, 1.234), (1000, 0.004), (3, 0.1)]
    sales = [
        make_sale(n, quantidade=units, valor_unit=price)
        for n, (units, price) in enumerate(prices)
    ]
    silver = recompute_silver(bronze_rows(spark, sales))
    assert values(silver.filter("is_valid"), "valor_total") == [0.3, 4.0, 12.34]
