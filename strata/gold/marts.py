"""Gold data marts defined by dimensions and measures.

Input sales must have their total in a ``cents`` column, from ``get_valid_sales`` or ``with_cents``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from strata.functions.money import mean_amount, to_amount
from strata.operators.joins import lookup_join
from strata.operators.ranking import top_k
from strata.silver.sales import Labels
from strata.storage.scratch import materialize
from strata.storage.table import Table

Measure = str | Column

_MEASURES = {
    "receita": lambda: to_amount(F.sum("cents")),
    "qtd_vendas": lambda: count("*"),
    "n_priced": lambda: count("cents"),
    "n_units": lambda: F.sum("quantidade"),
    "n_customers": lambda: count_distinct("id_cliente"),
    "ticket_medio": lambda: mean_amount(F.sum("cents"), count("cents")),
    "ultima_venda": lambda: F.max("data_venda"),
}

HEADLINE_MEASURES = ("receita", "qtd_vendas", "ticket_medio", "ultima_venda")


def get_measure(name: str, alias: str | None = None) -> Column:
    """Return the aggregate expression for a shared measure, optionally under an alias."""
    if name not in _MEASURES:
        raise ValueError(
            f"unknown measure {name!r}; choose from {', '.join(_MEASURES)}"
        )
    return _MEASURES[name]().alias(alias or name)


def summarize(
    sales: DataFrame, dimensions: Sequence[str | Column], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate sales by ``dimensions``. Measures are shared measure names or aggregate columns."""
    aggregates = [get_measure(m) if isinstance(m, str) else m for m in measures]
    return sales.groupBy(*dimensions).agg(*aggregates)


def build_mart(
    sales: DataFrame,
    gold: Table,
    dimensions: Sequence[str | Column],
    measures: Sequence[Measure],
    partition_by: Sequence[str] = (),
) -> Table:
    """Overwrite a Gold table with aggregated sales."""
    return gold.write(summarize(sales, dimensions, measures), "replace", partition_by)


def get_top_customers(
    sales: DataFrame, customers: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` customers by revenue, breaking ties by lowest ID.

    Only those ``k`` are looked up in the Bronze ``customers`` table.
    """
    totals = summarize(sales, ["id_cliente"], HEADLINE_MEASURES)
    top_customers = materialize(top_k(totals, [desc("receita"), "id_cliente"], k))
    labels = Labels.of_customers(
        lookup_join(
            customers, top_customers.select("id_cliente"), "id_cliente", "left_semi"
        )
    )
    enriched = top_customers.join(labels.rows, "id_cliente", "left").fillna(
        labels.defaults
    )
    return enriched.select("position", *labels.rows.columns, *HEADLINE_MEASURES)
