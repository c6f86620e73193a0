"""Flatten JSON order messages into an orders table and a child table of items."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import DoubleType, TimestampNTZType

from strata.functions.parsing import parse
from strata.model import SALES
from strata.operators.nested import explode_child_rows
from strata.plans.metrics import MetricsObserver
from strata.session import run_concurrently
from strata.sources.json_text import parse_objects
from strata.storage.layout import as_given
from strata.storage.scratch import workspace
from strata.storage.table import Table

log = logging.getLogger(__name__)

# Prices arrive as numbers or strings, so they are read as variants and converted afterwards.
ORDER_SCHEMA = """struct<
    pedido: string,
    data_venda: string,
    canal: string,
    cliente: struct<id_cliente: bigint, entrega: struct<cidade: string>>,
    itens: array<struct<id_venda: bigint, id_produto: bigint, quantidade: int, valor_unit: variant>>
>"""


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and parse each payload into ``order``, which is null if it is corrupt.

    Deduplication is needed because delivery is at-least-once.
    """
    return parse_objects(messages.distinct(), "payload", ORDER_SCHEMA, "order")


def load_orders(messages: DataFrame, orders: Table, dead_letters: Table) -> None:
    """Overwrite ``orders`` with flattened valid messages and ``dead_letters`` with corrupt ones.

    Each valid message becomes one row. Corrupt messages keep their raw payload.
    """
    is_corrupt = col("order").isNull()
    flattened = _parse_messages(
        messages.select("id_mensagem", "recebido_ts", "payload")
    ).select(
        "id_mensagem",
        "recebido_ts",
        "order.pedido",
        parse(col("order.data_venda"), TimestampNTZType()).alias("data_venda"),
        "order.canal",
        "order.cliente.id_cliente",
        "order.cliente.entrega.cidade",
        coalesce(array_size("order.itens"), lit(0)).alias("n_itens"),
        is_corrupt.alias("is_corrupt"),
        when(is_corrupt, col("payload")).alias("payload"),
    )
    observer = MetricsObserver(flattened, corrupt=count_if("is_corrupt"))
    with workspace(orders.spark) as scratch:
        flattened = scratch.materialize(observer.frame)
        valid_rows = flattened.filter(~col("is_corrupt")).drop("is_corrupt", "payload")
        corrupt_rows = flattened.filter("is_corrupt").select(
            "id_mensagem", "recebido_ts", "payload"
        )
        writes = [
            lambda: orders.write(valid_rows, "replace", layout=as_given),
            lambda: dead_letters.write(corrupt_rows, "replace"),
        ]
        run_concurrently(orders.spark, writes)
    log.info(
        "orders: %d messages, %d of them corrupt",
        observer.get(),
        observer.get("corrupt"),
    )


def explode_order_items(messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per item, with ``id_mensagem`` as the join key to orders.

    ``price_kind`` records the price's JSON type. String prices may use a decimal comma. If one
    fails to parse, the item is kept with a null price.
    """
    orders = _parse_messages(messages.select("id_mensagem", "payload")).select(
        "id_mensagem", "order.pedido", "order.cliente.id_cliente", "order.itens"
    )
    items = explode_child_rows(
        orders, ["id_mensagem", "pedido", "id_cliente"], "itens", "item_index"
    )
    return _with_unit_price(items).select(
        "id_mensagem",
        "item_index",
        "pedido",
        "id_cliente",
        "id_venda",
        "id_produto",
        "quantidade",
        "valor_unit",
        "price_kind",
    )


def extract_sales_and_rejects(messages: DataFrame) -> DataFrame:
    """Return one sale row per order item, plus one row per corrupt message.

    Sales inherit their order's customer, timestamp and channel. ``reason`` is set on rejected rows,
    and ``payload`` is kept only for corrupt messages.
    """
    is_corrupt = col("order").isNull()
    orders = _parse_messages(
        messages.select("id_mensagem", "recebido_ts", "payload")
    ).select(
        "id_mensagem",
        "recebido_ts",
        is_corrupt.alias("is_corrupt"),
        when(is_corrupt, col("payload")).alias("payload"),
        "order.cliente.id_cliente",
        parse(col("order.data_venda"), TimestampNTZType()).alias("data_venda"),
        "order.canal",
        when(is_corrupt, array(lit(None))).otherwise(col("order.itens")).alias("itens"),
    )
    items = _with_unit_price(
        explode_child_rows(orders, orders.columns[:-1], "itens", "item_index")
    )
    reason = when(col("is_corrupt"), "corrupt").when(isnull(SALES.key), "key_missing")
    message_cols = ["id_mensagem", "recebido_ts", "payload", "item_index"]
    return items.select(*message_cols, *SALES.columns, reason.alias("reason"))


def _with_unit_price(items: DataFrame) -> DataFrame:
    raw_price = col("valor_unit")
    variant_type = schema_of_variant(raw_price)
    price_kind = (
        when(variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(variant_type == "STRING", "string")
        .otherwise("missing")
    )
    parsed_price = parse(raw_price.cast("string"), DoubleType(), decimal_comma=True)
    price = when(col("price_kind") == "string", parsed_price)
    price = price.when(col("price_kind") == "number", raw_price.try_cast("double"))
    return items.withColumn("price_kind", price_kind).withColumn("valor_unit", price)
