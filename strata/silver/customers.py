"""The Silver customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strata.functions.masking import mask, salted_hash
from strata.model import CUSTOMERS, UNKNOWN_REGION
from strata.silver.sales import get_current_records


def masked_customers(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each customer's current record with the tax ID masked and the email hashed.

    Both are applied during the registry scan, so the plaintext never reaches shuffle files.
    """
    masked_pii = registry.select(
        "id_cliente",
        mask(col("cpf")).alias("cpf"),
        salted_hash(col("email")).alias("email_hash"),
    )
    customers = get_current_records(
        CUSTOMERS, bronze, [*CUSTOMERS.columns, "ingestao_ts"]
    )
    return (
        customers.fillna({"regiao": UNKNOWN_REGION})
        .join(masked_pii, "id_cliente", "left")
        .select(*CUSTOMERS.columns, "cpf", "email_hash", "ingestao_ts")
    )
