"""The dashboard table: revenue by customer region, product category and month."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from strata.errors import require_parameters
from strata.gold.marts import HEADLINE_MEASURES, summarize
from strata.model import MONTH_COLUMNS, SALES
from strata.plans.metrics import MetricsObserver
from strata.quality.rules import QualityGateResult, Rule, run_quality_gate
from strata.silver.sales import with_cents
from strata.storage import catalog, derived
from strata.storage.layout import Partition
from strata.storage.table import Table

log = logging.getLogger(__name__)

TABLE_NAME = "vendas_regiao_mes"
DASHBOARD_GRAIN = ("cliente_regiao", "produto_categoria", *MONTH_COLUMNS)


def cells(silver: DataFrame) -> DataFrame:
    """Aggregate valid Silver rows to the dashboard grain."""
    return summarize(
        with_cents(silver.filter("is_valid")), DASHBOARD_GRAIN, HEADLINE_MEASURES
    )


def write_gold(silver: DataFrame, gold: Table) -> Table:
    """Overwrite Gold with aggregates of the valid Silver rows."""
    input_observer = MetricsObserver(
        silver.filter("is_valid").select(
            *DASHBOARD_GRAIN, "valor_total", "data_venda", "is_valid"
        )
    )
    output_observer = MetricsObserver(cells(input_observer.frame))
    gold.write(
        output_observer.frame,
        "replace",
        MONTH_COLUMNS,
        progress={derived.SOURCE_VERSION_KEY: None},
    )
    log.info(
        "gold %s: read %d valid rows, wrote %d rows",
        gold.path,
        input_observer.get(),
        output_observer.get(),
    )
    return gold


def validate_and_write_gold(
    silver: DataFrame, gold: Table, rules: Iterable[Rule], on_fail: str = "block"
) -> QualityGateResult:
    """Validate Silver, then overwrite Gold. If the gate blocks, raise and leave Gold unchanged."""
    result = run_quality_gate(silver, list(rules), on_fail)
    write_gold(silver, gold)
    return result


def rebuild_gold(
    spark: SparkSession, silver_db: str, gold_path: str, *, gold_db: str | None = None
) -> Table:
    """Rebuild the table at ``gold_path`` from the sales table in ``silver_db``.

    If ``gold_db`` is set, register the result in the catalog as ``<gold_db>.vendas_regiao_mes``.
    """
    require_parameters(silver_db=silver_db, gold_path=gold_path)
    gold = Table(spark, gold_path, gold_db and f"{gold_db}.{TABLE_NAME}")
    return write_gold(catalog.read_table(spark, f"{silver_db}.{SALES.name}"), gold)


def refresh_months(silver: Table, gold: Table, months: Iterable[Partition]) -> Table:
    """Recompute the given month partitions without rewriting any others.

    Partitions with no remaining valid sales are dropped.
    """
    if months := set(months):
        gold.write(
            cells(silver.read(months)),
            "replace_partitions",
            MONTH_COLUMNS,
            partitions=months,
        )
    return gold


def refresh_changed_months(silver: Table, gold: Table) -> Table:
    """Refresh the month partitions that any job has changed in Silver since the last call."""
    return derived.follow(silver, gold, cells)
