"""The Silver returns table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def clean_returns(returns: DataFrame) -> DataFrame:
    """Deduplicate returns, keeping only those with a sale ID and a positive refund amount.

    The free-text reason column is dropped because it is large and may contain PII.
    """
    valid_returns = returns.filter(
        col("id_venda").isNotNull() & (col("valor_devolvido") > 0)
    )
    columns = [
        "id_devolucao",
        "id_venda",
        "quantidade",
        "valor_devolvido",
        "data_devolucao",
    ]
    return valid_returns.select(*columns).distinct()
