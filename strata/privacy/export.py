"""Sales and returns exports that let analysts count customers without identifying them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from strata.errors import require_parameters
from strata.functions.masking import extract_digits, salted_hash
from strata.operators.joins import lookup_join
from strata.privacy.discovery import redact
from strata.silver.sales import get_valid_sales


def pseudonymize_sales(
    bronze: DataFrame, registry_df: DataFrame, salt: str
) -> DataFrame:
    """Return valid sales with the customer ID and CPF (tax ID) replaced by deterministic tokens.

    Both have few enough possible values to be brute-forced, so ``salt`` must be kept secret.
    """
    require_parameters(salt=salt)
    cpf_digits = nullif(extract_digits(col("cpf")), lit(""))
    tokens_df = registry_df.select(
        "id_cliente", salted_hash(cpf_digits, salt).alias("cpf_token")
    )
    sales_df = get_valid_sales(bronze).select(
        "id_venda", "id_cliente", "id_produto", "dt", "valor_total"
    )
    return lookup_join(sales_df, tokens_df, "id_cliente", skew_from=bronze).select(
        "id_venda",
        salted_hash(col("id_cliente"), salt).alias("cliente_token"),
        "cpf_token",
        "id_produto",
        "dt",
        "valor_total",
    )


def redact_return_reasons(returns_df: DataFrame) -> DataFrame:
    """Deduplicate returns and redact PII throughout the reason text."""
    reasons_df = returns_df.select("id_devolucao", "id_venda", "motivo").distinct()
    return reasons_df.withColumn("motivo", redact(col("motivo")))
