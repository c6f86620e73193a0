"""Read a dataset: a folder that contains each of the lake's input tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from strata.errors import MissingInput
from strata.model import ENTITIES
from strata.storage import catalog
from strata.storage.files import Location, escape_glob

SCHEMAS = {
    **{
        e.name: ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in e.bronze_schema
        )
        for e in ENTITIES
    },
    "clientes_pii": (
        "id_cliente bigint, nome string, regiao string, cpf string, email string, "
        "telefone string, cidade string"
    ),
    "correcoes": (
        "id_venda bigint, id_cliente bigint, id_produto bigint, quantidade int, "
        "valor_unit double, data_venda timestamp_ntz, canal string, ingestao_ts timestamp_ntz"
    ),
    "exclusoes": "id_exclusao bigint, id_cliente bigint, id_venda bigint, pedido_ts timestamp_ntz",
    "devolucoes": (
        "id_devolucao bigint, id_venda bigint, quantidade int, valor_devolvido double, "
        "data_devolucao timestamp_ntz, motivo string"
    ),
    "campanhas": "id_campanha bigint, nome string, inicio timestamp_ntz, fim timestamp_ntz",
    "controle_carga": "tabela string, watermark timestamp_ntz",
    "permissoes": "papel string, regiao string, sensibilidade string",
    "landing_csv": (
        "id_linha bigint, arquivo string, tabela string, dt date, chegada_ts timestamp_ntz, "
        "cabecalho string, linha string"
    ),
    "landing_json": "id_mensagem bigint, recebido_ts timestamp_ntz, payload string",
}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    location = Location(spark, f"{folder}/{name}.parquet")
    if not location.exists():
        raise MissingInput(
            f"the dataset has no table {name}: {location} does not exist"
        )
    return str(location)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(spark, folder, name))
    )


def register_bronze(
    spark: SparkSession, folder: str, database: str, suffix: str = ""
) -> None:
    """Register the dataset's sales, customers and products tables in a Bronze database."""
    for entity in ENTITIES:
        path = table_path(spark, folder, entity.name)
        catalog.register_table(
            spark, f"{database}.{entity.name}{suffix}", path, entity.bronze_schema
        )
