"""Tests for Bronze ingestion of files, messages and database tables, and for incremental reads."""

import gzip
import logging
from datetime import date, datetime

import pytest

from strata.bronze import csv_checks
from strata.bronze.orders import load_orders, explode_order_items
from strata.bronze.watermarks import extract_increments, read_watermarks
from strata.model import SALES
from strata.session import create_local_dataframe
from strata.sources.csv_files import CsvFiles
from strata.sources.dataset import SCHEMAS
from strata.storage.table import Table
from tests.builders import (
    SALES_HEADER,
    make_bronze_df,
    write_landing_file,
    load_timestamp,
    make_sale,
)
from tests.compare import rows, values

VALID_LINE = "1,2,3,4,5.50,2026-07-21 10:00:00, app"
VALID_ROW = (1, 2, 3, 4, 5.5, datetime(2026, 7, 21, 10), " app")


@pytest.fixture
def landed(spark, tmp_path):
    return lambda: CsvFiles.under(spark, f"{tmp_path}/vendas")


def test_file_split_across_partitions_drops_only_header(spark, tmp_path, landed):
    write_landing_file(tmp_path, "vendas/a.csv", "n", *map(str, range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        records_df = landed().records()
        assert records_df.rdd.getNumPartitions() > 4
        assert sorted(map(int, values(records_df, "n"))) == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_invalid_lines_go_to_dead_letter_table(tmp_path, landed, table):
    # These lines are intentionally malformed.
    errors_by_line = {
        "1,2": "field count differs from the header",
        ",2,3,4,5,,app": "empty id_venda",
        '1,x,3,4,"5,5",,app': "unreadable id_cliente,valor_unit",
    }
    write_landing_file(
        tmp_path, "vendas/a.csv", SALES_HEADER, VALID_LINE, *errors_by_line
    )
    assert rows(csv_checks.read_validated(landed(), SALES, table)) == [
        (*VALID_ROW, "vendas/a.csv")
    ]
    assert dict(rows(table.read().select("raw_line", "fault"))) == errors_by_line


def test_permissive_read_keeps_every_line(tmp_path, landed):
    write_landing_file(
        tmp_path, "vendas/a.csv", "valor_unit,id_venda,canal", '"5,5",1, app ', "N/D,x"
    )
    df = csv_checks.read_permissive(landed(), SALES)
    assert rows(
        df.select("id_venda", "valor_unit", "canal", "unreadable", "raw_line")
    ) == [
        (None, None, None, "id_venda,valor_unit", "N/D,x"),
        (1, 5.5, "app", None, None),
    ]


def test_strict_load_accepts_or_rejects_entire_file(tmp_path, landed, table):
    write_landing_file(tmp_path, "vendas/a.csv", SALES_HEADER, VALID_LINE, VALID_LINE)
    write_landing_file(
        tmp_path, "vendas/b.csv", SALES_HEADER, VALID_LINE, "1,2,3,four,5,,app"
    )
    write_landing_file(
        tmp_path, "vendas/c.csv", f"{SALES_HEADER},cupom", f"{VALID_LINE},"
    )
    load_results = rows(csv_checks.load_strict(landed(), SALES, table).drop("arquivo"))
    assert load_results == [
        ("bad_header", 1, 0, f"unexpected header {SALES_HEADER},cupom"),
        ("bad_value", 2, 0, "unreadable quantidade"),
        ("loaded", 2, 2, None),
    ]
    assert rows(table.read()) == [(*VALID_ROW, "vendas/a.csv")] * 2


def test_schema_inference_widens_types_across_files(tmp_path, landed):
    write_landing_file(tmp_path, "vendas/a.csv", "a,b,c,d", "1,1,1,")
    write_landing_file(tmp_path, "vendas/b.csv", "c,b,a", "x,1.5,3000000000")
    df = csv_checks.read_inferred(landed())
    assert dict(df.dtypes) == {
        "a": "bigint",
        "b": "double",
        "c": "string",
        "d": "string",
    }
    assert rows(df) == [(1, 1.0, "1", None), (3_000_000_000, 1.5, "x", None)]


def test_field_type_mismatch_does_not_mark_message_corrupt(spark, table):
    # These messages are synthetic and intentionally malformed.
    mistyped = '{"cliente": {"id_cliente": "x"}, "pedido": "P1"}'
    truncated = '{"pedido": "P2"'
    messages = [
        (1, load_timestamp(1), mistyped),
        (2, load_timestamp(1), truncated),
        (2, load_timestamp(1), truncated),
    ]
    corrupt_table = Table.scratch(spark)
    load_orders(
        create_local_dataframe(spark, messages, SCHEMAS["landing_json"]),
        table,
        corrupt_table,
    )
    assert rows(table.read().select("pedido", "id_cliente", "n_itens")) == [
        ("P1", None, 0)
    ]
    assert rows(corrupt_table.read()) == [messages[1]]


def test_watermarks_advance_only_after_increment_is_written(spark, table, tmp_path):
    def extract(*days, folder="out"):
        source_df = make_bronze_df(spark, [make_sale(day, loaded=day) for day in days])
        increment = extract_increments(
            {"vendas": source_df}, table, f"{tmp_path}/{folder}"
        )["vendas"]
        return values(increment.rows, "id_venda")

    table.write(
        create_local_dataframe(
            spark, [("other", load_timestamp(9))], SCHEMAS["controle_carga"]
        ),
        "append",
    )
    assert extract(1, 2) == [1, 2]
    (tmp_path / "a_file").touch()
    with pytest.raises(Exception, match="a_file"):
        extract(1, 2, 3, folder="a_file")
    assert extract(1, 2, 3) == [3]
    assert extract(1) == []
    assert read_watermarks(table) == {
        "vendas": load_timestamp(3),
        "other": load_timestamp(9),
    }


def test_json_envelope_injection_is_rejected(spark, table):
    # All payloads except the last are intentionally malformed.
    payloads = [
        '{"pedido":"A"}],"x":[1',
        '{"pedido":"B","itens":[{"id_venda":1}]}],"closed":true} junk',
        '{"pedido":"C"}],"body":[{"pedido":"D"}',
        '{"pedido":"E"},{"pedido":"F"}]}',
        '{"pedido":"G"}',
    ]
    records = [
        (message_id, load_timestamp(1), payload)
        for message_id, payload in enumerate(payloads)
    ]
    messages_df = create_local_dataframe(spark, records, SCHEMAS["landing_json"])
    load_orders(messages_df, table, Table.scratch(spark))
    assert values(table.read(), "pedido") == ["G"]
    assert explode_order_items(messages_df).isEmpty()
