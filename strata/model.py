"""Retail data model: sales, customer and product schemas, plus audit and partition columns."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Audit columns added in Bronze: ingestion timestamp, source file, batch ID and ingestion date.
AUDIT_SCHEMA = (
    StructType()
    .add("ingestao_ts", TimestampNTZType())
    .add("arquivo_origem", StringType())
    .add("batch_id", StringType())
    .add("dt_ingestao", DateType())
)

# Partition columns: Bronze by ingestion date, Silver and Gold by sale year and month.
LOAD_DATE_COLUMNS = ("dt_ingestao",)
MONTH_COLUMNS = ("ano", "mes")

# Default labels for sales with an unknown customer region or product category.
UNKNOWN_REGION = "NAO_INFORMADO"
UNKNOWN_CATEGORY = "SEM_CATEGORIA"


@dataclass(frozen=True)
class Entity:
    """A source table. Its first column is the business key, which is not unique in Bronze."""

    name: str
    schema: StructType
    recency: tuple[str, ...] = ("ingestao_ts",)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def bronze_schema(self) -> StructType:
        return StructType(self.schema.fields + AUDIT_SCHEMA.fields).toNullable()

    def precedence(self, required_columns: Iterable[str] | None = None) -> list[str]:
        """Return the sort columns that select the latest row per key, most significant first.

        Recency can tie within a batch, so the remaining columns break ties in schema order. The
        list ends at the last required column: later columns cannot affect the values selected for
        earlier ones, and pruning them avoids reading and shuffling them.
        """
        order = list(
            dict.fromkeys(
                [*self.recency, *self.columns[1:], *AUDIT_SCHEMA.fieldNames()]
            )
        )
        names = self.columns if required_columns is None else required_columns
        last_index = max(
            (order.index(name) for name in names if name != self.key), default=0
        )
        return order[: last_index + 1]


SALES = Entity(
    "vendas",
    StructType()
    .add("id_venda", LongType(), nullable=False)
    .add("id_cliente", LongType())
    .add("id_produto", LongType())
    .add("quantidade", IntegerType())
    .add("valor_unit", DoubleType())
    .add("data_venda", TimestampNTZType())
    .add("canal", StringType()),
    recency=("ingestao_ts", "data_venda"),
)

CUSTOMERS = Entity(
    "clientes",
    StructType()
    .add("id_cliente", LongType(), nullable=False)
    .add("nome", StringType())
    .add("regiao", StringType()),
)

PRODUCTS = Entity(
    "produtos",
    StructType()
    .add("id_produto", LongType(), nullable=False)
    .add("categoria", StringType())
    .add("marca", StringType()),
)

ENTITIES = (SALES, CUSTOMERS, PRODUCTS)
