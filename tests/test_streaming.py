"""Tests for streaming across micro-batches, restarts and batch replays."""

import json
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from strata.operators.changes import missing_from
from strata.session import create_local_dataframe
from strata.silver.sales import get_dimensions, build_silver_rows
from strata.sources.dataset import SCHEMAS
from strata.storage.table import Table
from strata.streaming import layers
from strata.streaming.batches import read_file_stream
from strata.streaming.closing import DayBooks, close_days
from strata.streaming.orders import OrderTables, orders_to_gold
from tests.builders import (
    JULY,
    JUNE,
    MAY,
    make_bronze_df,
    bronze_rows,
    month,
    load_timestamp,
    make_sale,
)
from tests.compare import assert_dataframes_equal, read_by_path, rows, values


class CrashOnceTable(Table):
    """A table that simulates a crash after its first write, before Spark commits the batch."""

    def write(self, *args, **kwargs):
        super().write(*args, **kwargs)
        if self.number == 0:
            raise OSError("the process died")
        return self


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to the source directory, start a stream from its checkpoint, and await termination."""

    def run(start_query, records):
        df = make_bronze_df(spark, records) if isinstance(records, list) else records
        df.coalesce(1).write.parquet(f"{tmp_path}/inbox", "append")
        stream_df = read_file_stream(
            spark, f"{tmp_path}/inbox", df.schema, files_per_batch=1
        )
        start_query(stream_df, checkpoint=f"{tmp_path}/checkpoint").awaitTermination()

    return run


@pytest.fixture
def feed_with_crash(feed):
    def run(start_query, first_batch, second_batch):
        with pytest.raises(StreamingQueryException, match="the process died"):
            feed(start_query, first_batch)
        feed(start_query, second_batch)

    return run


@pytest.fixture
def labels(spark):
    return get_dimensions(bronze_rows(spark, []))


def test_each_delivered_message_is_appended_exactly_once(spark, feed_with_crash):
    messages = [
        (1, load_timestamp(1), None),
        (1, load_timestamp(1), None),
        (2, load_timestamp(2), "{"),
    ]
    batch_df = create_local_dataframe(spark, messages, SCHEMAS["landing_json"])
    bronze = CrashOnceTable.scratch(spark)
    feed_with_crash(partial(layers.append_messages, bronze=bronze), batch_df, batch_df)
    assert rows(bronze.read().select(batch_df.columns)) == rows(
        batch_df.union(batch_df)
    )
    assert bronze.partitions == {("2026-08-01",), ("2026-08-02",)}
    assert len(set(values(bronze.read(), "batch_id"))) == 2


def test_stream_auto_compacts_small_files(table, feed, monkeypatch):
    monkeypatch.setattr("strata.streaming.batches.BATCHES_PER_COMPACTION", 3)
    for sale_id in range(3):
        feed(
            partial(layers.append_first_occurrences, output=table), [make_sale(sale_id)]
        )
    assert values(table.read(), "id_venda") == [0, 1, 2]
    assert len(table.read().inputFiles()) == 1


def test_duplicates_are_dropped_regardless_of_lateness(spark, feed_with_crash):
    output = CrashOnceTable.scratch(spark)
    first_batch = [
        make_sale(1),
        make_sale(1),
        make_sale(2, data_venda=None, canal=None),
    ]
    second_batch = [
        make_sale(1, 30),
        make_sale(1, canal="loja "),
        make_sale(2, 30, data_venda=None, canal=None),
    ]
    feed_with_crash(
        partial(layers.append_first_occurrences, output=output),
        first_batch,
        second_batch,
    )
    assert rows(output.read().select("id_venda", "canal")) == [
        (1, "loja"),
        (1, "loja "),
        (2, None),
    ]


def test_each_row_is_enriched_exactly_once(spark, labels, feed_with_crash):
    output = CrashOnceTable.scratch(spark)
    start_query = partial(layers.append_enriched, labels=labels, output=output)
    feed_with_crash(
        start_query, [make_sale(1)], [make_sale(1), make_sale(2, id_cliente=None)]
    )
    assert rows(output.read().select("id_venda", "cliente_regiao", "is_valid")) == [
        (1, "Sul", True),
        (1, "Sul", True),
        (2, "NAO_INFORMADO", False),
    ]


def test_streamed_silver_matches_batch_build(spark, labels, feed_with_crash):
    silver = CrashOnceTable.scratch(spark)
    first_batch = [make_sale(1, loaded=5), make_sale(2, data_venda=MAY)]
    second_batch = [
        make_sale(1, loaded=4, data_venda=MAY),
        make_sale(2, loaded=2, data_venda=JULY),
    ]
    feed_with_crash(
        partial(layers.upsert_silver, labels=labels, silver=silver),
        first_batch,
        second_batch,
    )
    assert_dataframes_equal(
        silver.read(),
        build_silver_rows(make_bronze_df(spark, first_batch + second_batch), labels),
    )
    assert silver.partitions == {month(JUNE), month(JULY)}


@pytest.mark.parametrize("crash_after", ["late", "counted", "daily"])
def test_daily_revenue_does_not_double_count_replayed_batches(
    spark, labels, feed_with_crash, crash_after
):
    tables = {name: Table.scratch(spark) for name in ("late", "counted", "daily")}
    tables[crash_after] = CrashOnceTable.scratch(spark)
    cutoff = JUNE + layers.ALLOWED_DELAY
    on_time_sale = make_sale(1, ingestao_ts=cutoff)
    late_sale = make_sale(2, ingestao_ts=cutoff + timedelta(seconds=1))
    feed_with_crash(
        partial(layers.maintain_daily_revenue, customers=labels[0], **tables),
        [on_time_sale, late_sale, {**on_time_sale, "valor_unit": None}],
        [
            on_time_sale,
            late_sale,
            {**on_time_sale, "quantidade": 1},
            make_sale(3, data_venda=MAY),
        ],
    )
    assert rows(
        tables["daily"].read().select("dt", "receita", "qtd_vendas", "n_late")
    ) == [
        (MAY.date(), 0.0, 0, 1),
        (JUNE.date(), 30.0, 2, 2),
    ]
    assert values(tables["late"].read(), "id_venda") == [2, 2, 3]


def make_sale_on_day(sale_id, day, **overrides):
    timestamp = datetime(2026, 3, day, 2, 30)
    return make_sale(
        sale_id, **{"data_venda": timestamp, "ingestao_ts": timestamp, **overrides}
    )


@pytest.mark.parametrize("crash_after", ["late", "closed", "open"])
def test_closed_open_and_late_totals_reconcile_with_input(
    spark, feed_with_crash, crash_after
):
    tables = {name: Table.scratch(spark) for name in ("closed", "open", "late")}
    books = DayBooks(
        **tables | {crash_after: CrashOnceTable.scratch(spark)}, dimensions=[]
    )
    misdated_sales = [
        make_sale_on_day(9, 7, data_venda=datetime(year, 1, 1)) for year in (1969, 2030)
    ]
    feed_with_crash(
        partial(close_days, books=books, delay=timedelta(days=1)),
        [make_sale_on_day(1, 6), make_sale_on_day(2, 8), *misdated_sales],
        [
            make_sale_on_day(3, 6),
            make_sale_on_day(4, 8),
            make_sale_on_day(5, 20),
            make_sale_on_day(6, 20, quantidade=0),
        ],
    )
    assert [(str(dt), *rest) for dt, *rest in rows(books.totals())] == [
        ("1969-01-01", 20.0, 1, "closed"),
        ("2026-03-06", 20.0, 1, "closed"),
        ("2026-03-06", 20.0, 1, "late"),
        ("2026-03-08", 40.0, 2, "closed"),
        ("2026-03-20", 20.0, 1, "open"),
        ("2030-01-01", 20.0, 1, "open"),
    ]


def test_message_is_appended_once_even_if_first_delivery_is_weeks_late(
    spark, table, feed
):
    for deliveries in ([(1, 20), (1, 20)], [(3, 28)], [(2, 1), (1, 20)], [(2, 1)]):
        records = [
            (message_id, load_timestamp(day), None) for message_id, day in deliveries
        ]
        messages_df = create_local_dataframe(spark, records, SCHEMAS["landing_json"])
        options = {
            "output": table,
            "columns": messages_df.columns,
            "time": "recebido_ts",
        }
        feed(partial(layers.append_first_occurrences, **options), messages_df)
    assert values(read_by_path(table), "id_mensagem") == [1, 2, 3]


def test_deduplication_scans_only_partitions_matching_batch_dates(
    table, feed, monkeypatch
):
    start_query = partial(layers.append_first_occurrences, output=table)
    feed(start_query, [make_sale_on_day(day, day) for day in (1, 2, 28)])
    scanned_partitions = []

    def record_scanned_partitions(incoming_df, existing_df):
        scanned_partitions.extend(
            path.split("/")[-2] for path in existing_df.inputFiles()
        )
        return missing_from(incoming_df, existing_df)

    monkeypatch.setattr(layers, "missing_from", record_scanned_partitions)
    feed(start_query, [make_sale_on_day(1, 1), make_sale_on_day(3, 1)])
    assert scanned_partitions == ["dt=2026-03-01"]
    assert values(table.read(), "id_venda") == [1, 2, 3, 28]


@pytest.mark.parametrize("crash_after", ["quarantine", "silver"])
def test_orders_reach_gold_exactly_once(spark, labels, feed_with_crash, crash_after):
    table_names = ("bronze", "quarantine", "silver", "gold")
    table_classes = [
        CrashOnceTable if name == crash_after else Table for name in table_names
    ]
    tables = OrderTables(*(table_class.scratch(spark) for table_class in table_classes))
    item = {"id_venda": 7, "id_produto": 1, "quantidade": 2, "valor_unit": "1,50"}
    order = {"data_venda": str(JUNE), "cliente": {"id_cliente": 1}, "itens": [item, {}]}
    # The second payload is intentionally truncated.
    messages = [
        (1, load_timestamp(1), json.dumps(order)),
        (2, load_timestamp(1), '{"itens":['),
    ]
    batches = [
        create_local_dataframe(spark, batch, SCHEMAS["landing_json"])
        for batch in (messages, messages[:1])
    ]
    feed_with_crash(partial(orders_to_gold, labels=labels, tables=tables), *batches)
    assert values(tables.bronze.read(), "id_mensagem") == [1, 1, 2]
    assert values(tables.quarantine.read(), "reason") == [
        "corrupt",
        *["key_missing"] * 2,
    ]
    assert rows(read_by_path(tables.gold).select("cliente_regiao", "receita")) == [
        ("Sul", 3.0)
    ]
