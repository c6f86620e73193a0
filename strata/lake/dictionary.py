"""Data dictionary: column descriptions and lineage, stored as comments in the catalog."""

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from strata.functions.columns import quoted
from strata.operators.changes import union_by_name
from strata.storage import catalog

log = logging.getLogger(__name__)

_LINEAGE_PREFIX = " Made from: "


class ColumnDescription(NamedTuple):
    """A column's description and lineage.

    ``made_from`` lists source columns in the previous layer as space-separated ``table.column``.
    """

    description: str
    made_from: str = ""


TableDescriptions = Mapping[tuple[str, str], Mapping[str, ColumnDescription]]

_CONTROL_DESCRIPTIONS = {
    "ingestao_ts": "Instant of the load, in UTC.",
    "arquivo_origem": "File that the row was loaded from.",
    "batch_id": "Id of the load.",
    "dt_ingestao": "Day of the load.",
    "dt_landing": "Date of the folder that the file landed in.",
}
_SALE_DESCRIPTIONS = {
    "id_venda": "Id of the sale.",
    "id_cliente": "Id of the customer who bought.",
    "id_produto": "Id of the product sold.",
    "quantidade": "Number of units sold.",
    "valor_unit": "Price of one unit.",
    "data_venda": "Time of the sale, in UTC.",
    "canal": "Channel of the sale.",
}
_CUSTOMER_DESCRIPTIONS = {
    "id_cliente": "Id of the customer.",
    "nome": "Name.",
    "regiao": "Home region.",
}
_PRODUCT_DESCRIPTIONS = {
    "id_produto": "Id of the product.",
    "categoria": "Category.",
    "marca": "Brand.",
}
_AMOUNT_SOURCE_COLUMNS = "vendas.quantidade vendas.valor_unit"


def _describe_bronze_columns(
    columns: Mapping[str, str],
) -> dict[str, ColumnDescription]:
    return {
        name: ColumnDescription(text)
        for name, text in {**columns, **_CONTROL_DESCRIPTIONS}.items()
    }


def _describe_passthrough_columns(**columns: str) -> dict[str, ColumnDescription]:
    return {
        name: ColumnDescription(text, f"vendas.{name}")
        for name, text in columns.items()
    }


# Column descriptions, keyed by layer and table.
LAKE_COLUMNS: TableDescriptions = {
    ("bronze", "vendas"): _describe_bronze_columns(_SALE_DESCRIPTIONS),
    ("bronze", "clientes"): _describe_bronze_columns(_CUSTOMER_DESCRIPTIONS),
    ("bronze", "produtos"): _describe_bronze_columns(_PRODUCT_DESCRIPTIONS),
    ("silver", "vendas"): {
        **_describe_passthrough_columns(
            **_SALE_DESCRIPTIONS,
            ingestao_ts="Instant at which this version was loaded, in UTC.",
        ),
        "cliente_nome": ColumnDescription(
            "Current name of the customer.", "clientes.nome"
        ),
        "cliente_regiao": ColumnDescription(
            "Current region, or NAO_INFORMADO.", "clientes.regiao"
        ),
        "produto_categoria": ColumnDescription(
            "Current category, or SEM_CATEGORIA.", "produtos.categoria"
        ),
        "produto_marca": ColumnDescription(
            "Current brand of the product.", "produtos.marca"
        ),
        "valor_total": ColumnDescription(
            "Quantity times unit price.", _AMOUNT_SOURCE_COLUMNS
        ),
        "is_valid": ColumnDescription(
            "Whether the sale has a customer, a time and a total above 0.",
            f"{_AMOUNT_SOURCE_COLUMNS} vendas.id_cliente vendas.data_venda",
        ),
        "dt": ColumnDescription("Day of the sale.", "vendas.data_venda"),
        "ano": ColumnDescription("Year of the sale.", "vendas.data_venda"),
        "mes": ColumnDescription(
            "Month of the sale, from 1 to 12.", "vendas.data_venda"
        ),
    },
    ("gold", "vendas_regiao_mes"): {
        **_describe_passthrough_columns(
            cliente_regiao="Region of the customers.",
            produto_categoria="Category of the products.",
            ano="Year of the sales.",
            mes="Month of the sales, from 1 to 12.",
        ),
        "receita": ColumnDescription(
            "Revenue of the valid sales.", "vendas.valor_total"
        ),
        "qtd_vendas": ColumnDescription("Number of valid sales.", "vendas.id_venda"),
        "ticket_medio": ColumnDescription(
            "Revenue per sale.", "vendas.valor_total vendas.id_venda"
        ),
        "ultima_venda": ColumnDescription(
            "Time of the latest valid sale.", "vendas.data_venda"
        ),
    },
}


def write_column_comments(
    spark: SparkSession, lake_name: str, columns: TableDescriptions = LAKE_COLUMNS
) -> None:
    """Write descriptions and lineage as column comments on ``<lake_name>_<layer>.<table>``.

    Comments persist across rebuilds and appear in ``DESCRIBE``. Undocumented columns are logged,
    except for internal columns, whose names start with an underscore.
    """
    for (layer, table), descriptions in columns.items():
        table_name = f"{lake_name}_{layer}.{table}"
        comments = {
            c: _format_comment(d)
            for c, d in descriptions.items()
            if d.description.strip()
        }
        if missing := [
            column
            for column in _list_public_columns(spark, table_name)
            if column not in comments
        ]:
            log.warning("%s: no description of %s", table_name, ", ".join(missing))
        catalog.set_column_comments(spark, table_name, comments)


def build_data_dictionary(
    spark: SparkSession,
    lake_name: str,
    tables: Iterable[tuple[str, str]] = tuple(LAKE_COLUMNS),
) -> DataFrame:
    """Return one row per public column of ``tables``, with catalog metadata and non-null count."""
    return union_by_name(
        _entries(spark, lake_name, layer, table) for layer, table in tables
    )


def _format_comment(entry: ColumnDescription) -> str:
    lineage = ",".join(sorted(entry.made_from.split()))
    return entry.description + (_LINEAGE_PREFIX + lineage if lineage else "")


def _list_public_columns(spark: SparkSession, table_name: str) -> list[str]:
    return [
        column
        for column in catalog.read_table(spark, table_name).columns
        if column[0] != "_"
    ]


def _entries(spark: SparkSession, lake_name: str, layer: str, table: str) -> DataFrame:
    table_name = f"{lake_name}_{layer}.{table}"
    df = catalog.read_table(spark, table_name)
    entries = []
    partition_columns = catalog.describe_table(spark, table_name)["partition_columns"]
    for field in (
        df.schema[column] for column in _list_public_columns(spark, table_name)
    ):
        description, _, lineage = field.metadata.get("comment", "").partition(
            _LINEAGE_PREFIX
        )
        entry = {
            "layer": lit(layer),
            "tabela": lit(table),
            "column_name": lit(field.name),
            "data_type": lit(field.dataType.simpleString()),
            "is_partition": lit(field.name in partition_columns),
            "n_filled": count(quoted(field.name)),
            "description": lit(description or None).cast("string"),
            "made_from": lit(lineage or None).cast("string"),
        }
        entries.append(struct(*[value.alias(key) for key, value in entry.items()]))
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
