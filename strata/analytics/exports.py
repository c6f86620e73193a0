"""Exports for consumers outside the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from strata.operators.sequences import with_global_row_number
from strata.storage.layout import as_given
from strata.storage.table import Table


def export_large_sales(sales: DataFrame, threshold: float, target: Table) -> Table:
    """Overwrite ``target`` with all sales above ``threshold``, ranked by descending total.

    Each file is sorted and holds a contiguous range of ``position``.
    """
    columns = ["id_venda", "id_cliente", "data_venda", "valor_total"]
    large_sales = sales.filter(col("valor_total") > threshold).select(*columns)
    ranked = with_global_row_number(large_sales, [desc("valor_total"), "id_venda"])
    return target.write(ranked.select("position", *columns), "replace", layout=as_given)
