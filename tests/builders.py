"""Test data builders with defaults, so each test specifies only the relevant values."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id

from strata.bronze.rows import BronzeRows
from strata.model import CUSTOMERS, PRODUCTS, SALES, Entity
from strata.session import create_local_dataframe

MAY, JUNE, JULY = (datetime(2026, month, 15, 12) for month in (5, 6, 7))
SALES_HEADER = ",".join(SALES.columns)


def load_timestamp(day: int) -> datetime:
    """Return the ingestion timestamp for the given day in August."""
    return datetime(2026, 8, day, 2)


def month(timestamp: datetime) -> tuple[str, str]:
    """Return the Silver or Gold (year, month) partition for a timestamp."""
    return str(timestamp.year), str(timestamp.month)


def _make_ingestion_metadata(day: int) -> dict:
    return {
        "ingestao_ts": load_timestamp(day),
        "arquivo_origem": f"file_{day}.csv",
        "batch_id": f"{load_timestamp(day):%Y%m%d%H%M%S}",
        "dt_ingestao": load_timestamp(day).date(),
    }


def make_sale(id_venda: int, loaded: int = 1, **overrides: object) -> dict:
    """Build a valid June sale totaling 20.00, then apply any field ``overrides``."""
    defaults = (id_venda, 1, 1, 2, 10.0, JUNE, "loja")
    return {
        **dict(zip(SALES.columns, defaults)),
        **_make_ingestion_metadata(loaded),
        **overrides,
    }


def make_customer(
    id_cliente: int, nome: str | None, regiao: str | None, loaded: int = 1
) -> dict:
    return {
        "id_cliente": id_cliente,
        "nome": nome,
        "regiao": regiao,
        **_make_ingestion_metadata(loaded),
    }


def make_product(
    id_produto: int, categoria: str | None, marca: str | None, loaded: int = 1
) -> dict:
    return {
        "id_produto": id_produto,
        "categoria": categoria,
        "marca": marca,
        **_make_ingestion_metadata(loaded),
    }


def make_bronze_df(
    spark: SparkSession, records: list[dict], entity: Entity = SALES
) -> DataFrame:
    columns = entity.bronze_schema.fieldNames()
    return create_local_dataframe(
        spark,
        [[row[column] for column in columns] for row in records],
        entity.bronze_schema,
    )


def bronze_rows(
    spark: SparkSession,
    sales: list[dict],
    customers: list[dict] | None = None,
    products: list[dict] | None = None,
) -> BronzeRows:
    """Build Bronze inputs, defaulting to the customer and product that ``make_sale`` references."""
    return BronzeRows(
        make_bronze_df(spark, sales),
        make_bronze_df(spark, customers or [make_customer(1, "Ana", "Sul")], CUSTOMERS),
        make_bronze_df(spark, products or [make_product(1, "Casa", "Lar")], PRODUCTS),
    )


def write_landing_file(landing_dir: Path, name: str, *lines: str) -> None:
    """Write a text file to the landing directory."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    return df.repartition(2).filter(assert_true(spark_partition_id() < 0).isNull())
