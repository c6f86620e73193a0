"""Privacy jobs for the tables in a dataset folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from strata.model import UNKNOWN_REGION
from strata.operators.changes import union_labelled
from strata.privacy.access import apply_column_level_security, apply_row_level_security
from strata.privacy.discovery import find_personal_data
from strata.privacy.export import pseudonymize_sales, redact_return_reasons
from strata.silver.sales import Labels, get_current_sales
from strata.sources.dataset import load
from strata.storage.layout import as_given
from strata.storage.table import Table

# Sensitivity tag for each customer registry column.
REGISTRY_TAGS = {
    "id_cliente": "publico",
    "regiao": "publico",
    "nome": "interno",
    "cidade": "interno",
    "cpf": "pii",
    "email": "pii",
    "telefone": "pii",
}


def pii_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII types found in each string column of the registry and returns tables."""
    tables = ("clientes_pii", "devolucoes")
    return union_labelled(
        {t: find_personal_data(load(spark, folder, t)) for t in tables}, "tabela"
    )


def pseudonymized_sales_export(
    spark: SparkSession, folder: str, salt: str = "demo-salt"
) -> DataFrame:
    """Write and return a pseudonymized export of valid sales. Use a secret salt in production."""
    sales_df = load(spark, folder, "vendas")
    registry_df = load(spark, folder, "clientes_pii")
    export_df = pseudonymize_sales(sales_df, registry_df, salt)
    return Table.scratch(spark).write(export_df, "replace", layout=as_given).read()


def return_reasons_redacted(spark: SparkSession, folder: str) -> DataFrame:
    """Load return reasons with tax IDs, phone numbers and email addresses redacted."""
    return redact_return_reasons(load(spark, folder, "devolucoes"))


def role_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current sales each role can access, based on the customer's region."""
    bronze_df = load(spark, folder, "vendas")
    customer_labels = Labels.of_customers(load(spark, folder, "clientes"))
    sales_df = customer_labels.attach(
        get_current_sales(bronze_df), skew_from=bronze_df
    ).select("id_venda", "cliente_regiao", "data_venda", "valor_total")
    return apply_row_level_security(
        sales_df, load(spark, folder, "permissoes"), col("cliente_regiao")
    )


def role_column_filter(
    spark: SparkSession, folder: str, tags: Mapping[str, str] = REGISTRY_TAGS
) -> DataFrame:
    """Return the customer registry filtered and masked for each role."""
    registry_df = load(spark, folder, "clientes_pii")
    grants_df = load(spark, folder, "permissoes")
    region = coalesce("regiao", lit(UNKNOWN_REGION))
    return apply_column_level_security(
        registry_df, grants_df, region, tags, row_tag="publico"
    )
