"""Data quality reports for the tables in a dataset folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strata.bronze.rows import BronzeRows
from strata.model import SALES
from strata.operators.changes import union_labelled
from strata.quality.integrity import (
    summarize_foreign_key,
    find_orphan_sales,
    reconcile_customers,
    find_duplicate_keys,
)
from strata.quality.loads import arrivals_by_day, load_delays, load_metrics
from strata.quality.profile import (
    approximate_cardinality,
    find_frequent_values,
    profile,
)
from strata.quality.rules import REGISTRY_RULES, SALES_RULES, Rule, evaluate_rules
from strata.quality.rulesets import record_load_results, read_rules, load_retail_rules
from strata.silver.sales import get_current_records
from strata.sources.dataset import load
from strata.storage.table import Table

# Child table, key column and parent table.
FOREIGN_KEYS = (
    ("vendas", "id_cliente", "clientes"),
    ("vendas", "id_produto", "produtos"),
    ("devolucoes", "id_venda", "vendas"),
    ("correcoes", "id_venda", "vendas"),
)

CANDIDATE_KEYS = ("id_venda", "id_cliente", "id_produto", "dt_ingestao")


def quality_ruleset_report(
    spark: SparkSession,
    folder: str,
    sales_rules: Sequence[Rule] = SALES_RULES,
    registry_rules: Sequence[Rule] = REGISTRY_RULES,
) -> DataFrame:
    """Evaluate quality rules on raw sales, current sales and the customer registry."""
    sales_df = load(spark, folder, "vendas")
    reports = {
        "bronze": evaluate_rules(sales_df, sales_rules),
        "silver": evaluate_rules(get_current_records(SALES, sales_df), sales_rules),
        "pii": evaluate_rules(load(spark, folder, "clientes_pii"), registry_rules),
    }
    return union_labelled(reports, "layer")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report null counts, distinct counts and ranges for each raw sales column."""
    return profile(load(spark, folder, "vendas"), SALES.columns)


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ten most frequent values of each candidate join or partition key in sales."""
    return find_frequent_values(load(spark, folder, "vendas"), CANDIDATE_KEYS)


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of each candidate key in raw sales."""
    return approximate_cardinality(
        load(spark, folder, "vendas"), [*CANDIDATE_KEYS, "canal"]
    )


def referential_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, matched and orphaned rows for each foreign key."""
    summaries = {
        f"{child}.{key}": summarize_foreign_key(
            load(spark, folder, child), load(spark, folder, parent), key
        )
        for child, key, parent in FOREIGN_KEYS
    }
    return union_labelled(summaries, "link")


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return current sales that lack a registered customer, a registered product or a category."""
    return find_orphan_sales(BronzeRows.from_dataset(spark, folder))


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate sale IDs, classified as copies, revisions or conflicts."""
    return find_duplicate_keys(load(spark, folder, "vendas"), SALES)


def customer_registry_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the lake's customers with the registry export."""
    return reconcile_customers(
        load(spark, folder, "clientes"), load(spark, folder, "clientes_pii")
    )


def load_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report input counts and row outcomes for each sales load."""
    return load_metrics(load(spark, folder, "vendas"))


def load_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of days between sale and Bronze ingestion."""
    return load_delays(load(spark, folder, "vendas"))


def landing_arrival_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each day's sales files arrived in time for the nightly run."""
    return arrivals_by_day(
        load(spark, folder, "landing_csv").filter(col("tabela") == SALES.name)
    )


def quality_rules_per_load(
    spark: SparkSession,
    folder: str,
    rules_path: str | None = None,
    tables: Sequence[str] = ("vendas", "correcoes", "clientes_pii"),
) -> DataFrame:
    """Evaluate the rules in ``rules_path`` (default: the retail rules) on every load."""
    rules = read_rules(spark, rules_path) if rules_path else load_retail_rules()
    dfs_by_table = {name: load(spark, folder, name) for name in tables}
    return record_load_results(dfs_by_table, rules, Table.scratch(spark)).read()
