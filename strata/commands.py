"""Job entry points for schedulers, taking paths, catalog names and dates as parameters."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.bronze import bookmark
from strata.bronze.csv_checks import read_inferred
from strata.bronze.database import extract_table
from strata.bronze.ingest import ingest
from strata.bronze.orders import load_orders, explode_order_items
from strata.bronze.rows import BronzeRows, read_entity
from strata.gold import marts
from strata.gold.customer_history import (
    build_customer_versions,
    aggregate_sales_by_version,
)
from strata.gold.dashboard import refresh_changed_months, rebuild_gold
from strata.gold.star import Star
from strata.lake import runs
from strata.lake.accounts import reconcile_row_counts
from strata.lake.chain import ORDERS, Lake
from strata.lake.dictionary import build_data_dictionary, write_column_comments
from strata.model import CUSTOMERS, SALES
from strata.operators.nested import relationalize
from strata.operators.projection import normalize_column_names
from strata.plans.scans import enforce_scan_limit
from strata.privacy.erasure import AuditedTable, count_unerased_rows
from strata.quality.quarantine import quarantine_sales, release_corrected_sales
from strata.quality.rules import SALES_RULES, Rule, run_quality_gate
from strata.quality.rulesets import (
    get_applicable_rules,
    record_load_results,
    read_rules,
)
from strata.quality.schemas import enforce_schema
from strata.reports import find_report
from strata.silver import updates
from strata.silver.customers import masked_customers
from strata.silver.rebuild import rebuild_silver
from strata.silver.sales import get_dimensions, with_cents
from strata.sources import synthetic
from strata.sources.csv_files import CsvFiles
from strata.sources.dataset import SCHEMAS
from strata.sources.discovery import discover_tables
from strata.sources.jdbc import Database
from strata.storage import catalog
from strata.storage.history import list_versions, read_version, list_expired_folders
from strata.storage.layout import MEBIBYTE, as_given, write_parquet
from strata.storage.table import Table
from strata.streaming.batches import read_file_stream
from strata.streaming.layers import upsert_silver
from strata.streaming.orders import OrderTables, orders_to_gold
from strata.upkeep import compaction
from strata.upkeep.consistency import read_verified_by_path
from strata.upkeep.health import report_file_health
from strata.upkeep.retention import RetentionPolicy, apply_retention

log = logging.getLogger(__name__)

FailureMode = Literal["block", "alert"]


def _read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet and validate it against the schema of the dataset table ``table_name``."""
    expected_schema = StructType.fromDDL(SCHEMAS[table_name])
    return enforce_schema(spark.read.parquet(path), expected_schema, allow_extra=True)


def _read_valid_silver_sales(spark: SparkSession, silver_db: str) -> DataFrame:
    return with_cents(
        catalog.read_table(spark, f"{silver_db}.{SALES.name}").filter("is_valid")
    )


def _load_rules(spark: SparkSession, path: str | None) -> Sequence[Rule]:
    return read_rules(spark, path) if path else SALES_RULES


def run(
    spark: SparkSession,
    root: str,
    landing: str,
    run_at: datetime | None = None,
    name: str = "lake",
    history: str | None = None,
    on_fail: FailureMode = "alert",
    rebuild: bool = False,
    rules_path: str | None = None,
) -> None:
    """Run the nightly pipeline on new files: Bronze, Silver, quarantine, quality check and Gold."""
    options = {
        "rebuild": rebuild,
        "rules": _load_rules(spark, rules_path),
        "on_fail": on_fail,
    }
    Lake(spark, root, name, history).run(landing, run_at, **options)


def unlock(spark: SparkSession, root: str) -> None:
    """Release the stale lock that a killed run left on a lake."""
    runs.release_lock(Lake(spark, root).run_log())


def account(
    spark: SparkSession, root: str, name: str = "lake", history: str | None = None
) -> DataFrame:
    """Reconcile a lake's Bronze rows, counting each as keyless, invalid, passed or superseded."""
    return reconcile_row_counts(Lake(spark, root, name, history))


def dictionary(spark: SparkSession, name: str = "lake") -> DataFrame:
    """Write column comments for all three layers to the catalog and show the data dictionary."""
    write_column_comments(spark, name)
    return build_data_dictionary(spark, name)


def bronze(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    table: str,
    database: str | None = None,
    run_at: datetime | None = None,
    file_format: Literal["csv", "json", "text"] = "csv",
    pattern: str = "*",
    only_new: bool = False,
) -> None:
    """Append one source's landing files to its Bronze table without changing their content."""
    file_options = {
        "file_format": file_format,
        "pattern": pattern,
        "only_new": only_new,
    }
    ingest(
        spark,
        input_path,
        output_path,
        table,
        database=database,
        run_at=run_at,
        **file_options,
    )


def silver(
    spark: SparkSession, bronze_db: str, silver_path: str, silver_db: str | None = None
) -> None:
    """Rebuild Silver sales from the sales, customers and products of a Bronze database."""
    rebuild_silver(spark, bronze_db, silver_path, silver_db=silver_db)


def gold(
    spark: SparkSession, silver_db: str, gold_path: str, gold_db: str | None = None
) -> None:
    """Rebuild the Gold dashboard table from the sales of a Silver database."""
    rebuild_gold(spark, silver_db, gold_path, gold_db=gold_db)


def extract(
    spark: SparkSession,
    secret_path: str,
    source_table: str,
    output_path: str,
    split_by: str,
    changed_at: str | None = None,
    connections: int = 8,
) -> None:
    """Append a full or incremental extract of a relational database table to Bronze."""
    database = Database.from_secret(spark, secret_path)
    target = Table(spark, output_path)
    options = {
        "split_by": split_by,
        "changed_at": changed_at,
        "connections": connections,
    }
    extract_table(database, source_table, target, **options)


def reset_bookmark(spark: SparkSession, path: str) -> None:
    """Reset the bookmark that tracks which files a Bronze table has loaded."""
    bookmark.reset(Table(spark, path))


def infer_csv(spark: SparkSession, input_path: str) -> DataFrame:
    """Read CSV files with no declared schema, inferring the narrowest type for each column."""
    return read_inferred(CsvFiles.under(spark, input_path))


def flatten_json(
    spark: SparkSession, input_path: str, output_path: str, keys: list[str]
) -> None:
    """Flatten nested JSON Lines into a root table and one child table per array."""
    for path, df in relationalize(
        spark.read.json(input_path), keys, output_path
    ).items():
        Table(spark, path).write(normalize_column_names(df), "replace", layout=as_given)


def discover(spark: SparkSession, folder: str, database: str) -> None:
    """Register each table in a folder in the catalog, or add its new columns and partitions."""
    discover_tables(spark, folder, database)


def catch_up(
    spark: SparkSession, bronze_db: str, silver_path: str, control_path: str
) -> None:
    """Incrementally update Silver from Bronze rows loaded after the control table's watermarks."""
    bronze_rows = BronzeRows.from_catalog(spark, bronze_db)
    updates.load_since_watermark(
        Table(spark, silver_path), bronze_rows, Table(spark, control_path)
    )


def backfill(
    spark: SparkSession, bronze_db: str, silver_path: str, start: date, end: date
) -> None:
    """Reprocess an inclusive range of load dates into Silver."""
    bronze_rows = BronzeRows.from_catalog(spark, bronze_db)
    updates.backfill(Table(spark, silver_path), bronze_rows, start, end)


def correct(
    spark: SparkSession, bronze_db: str, silver_path: str, corrections_path: str
) -> None:
    """Merge corrected sales from Parquet into Silver."""
    corrections = _read_input(spark, corrections_path, "correcoes")
    dimensions = get_dimensions(BronzeRows.from_catalog(spark, bronze_db))
    updates.merge_corrections(Table(spark, silver_path), corrections, dimensions)


def delete(spark: SparkSession, silver_path: str, requests_path: str) -> None:
    """Delete sales and customers from Silver by id, using deletion requests in Parquet."""
    requests = _read_input(spark, requests_path, "exclusoes")
    updates.delete_requested(Table(spark, silver_path), requests)


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Recompute only the months of Gold that have changed in Silver."""
    refresh_changed_months(Table(spark, silver_path), Table(spark, gold_path))


def stream(
    spark: SparkSession,
    input_path: str,
    bronze_db: str,
    silver_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> None:
    """Upsert Parquet files of Bronze sales into Silver, once or on a trigger interval."""
    sales = read_file_stream(spark, input_path, SALES.bronze_schema)
    bronze_rows = BronzeRows.from_catalog(spark, bronze_db)
    target = Table(spark, silver_path)
    query = upsert_silver(
        sales,
        get_dimensions(bronze_rows),
        target,
        checkpoint_path,
        every,
        bronze_rows.sales,
    )
    query.awaitTermination()


def stream_orders(
    spark: SparkSession,
    input_path: str,
    root: str,
    checkpoint_path: str,
    name: str = "lake",
    history: str | None = None,
    every: str | None = None,
) -> None:
    """Stream Parquet files of JSON order messages into all three layers of a lake."""
    lake = Lake(spark, root, name, history)
    bronze_table, quarantine_table = (
        lake.table(layer, ORDERS) for layer in ("bronze", "quarantine")
    )
    tables = OrderTables(bronze_table, quarantine_table, lake.silver(), lake.gold())
    messages = read_file_stream(spark, input_path, SCHEMAS["landing_json"])
    dimensions = get_dimensions(lake.bronze_rows())
    orders_to_gold(
        messages, dimensions, tables, checkpoint_path, every
    ).awaitTermination()


def orders(spark: SparkSession, messages_path: str, output_root: str) -> None:
    """Parse JSON order messages from Parquet into order, item and quarantine tables."""
    messages = _read_input(spark, messages_path, "landing_json")
    orders_table, items_table, quarantine_table = (
        Table(spark, f"{output_root}/{name}")
        for name in ("pedidos", "itens", "quarentena")
    )
    load_orders(messages, orders_table, quarantine_table)
    items_table.write(explode_order_items(messages), "replace", layout=as_given)


def quarantine(
    spark: SparkSession, bronze_db: str, valid_path: str, quarantine_path: str
) -> None:
    """Split the current sales into a valid table and a quarantine table with rejection reasons."""
    sales = read_entity(spark, bronze_db, SALES)
    quarantine_sales(sales, Table(spark, valid_path), Table(spark, quarantine_path))


def release(
    spark: SparkSession, valid_path: str, quarantine_path: str, corrections_path: str
) -> None:
    """Move quarantined sales fixed by Parquet corrections to the valid table."""
    corrections = _read_input(spark, corrections_path, "correcoes")
    release_corrected_sales(
        Table(spark, valid_path), Table(spark, quarantine_path), corrections
    )


def audit_erasure(
    spark: SparkSession, requests_path: str, paths: list[str]
) -> DataFrame:
    """Audit the tables at ``<layer>/<table>`` paths for customers who requested deletion."""
    tables = [Table(spark, path) for path in paths]
    audited_tables = [
        AuditedTable(table.root.parent.name, table.root.name, table) for table in tables
    ]
    return count_unerased_rows(
        audited_tables, _read_input(spark, requests_path, "exclusoes")
    )


def mask_customers(
    spark: SparkSession, bronze_db: str, registry_path: str, silver_path: str
) -> None:
    """Rebuild Silver customers with the registry's tax numbers masked and its emails hashed."""
    customers = read_entity(spark, bronze_db, CUSTOMERS)
    masked_df = masked_customers(
        customers, _read_input(spark, registry_path, "clientes_pii")
    )
    Table(spark, silver_path).write(masked_df, "replace", layout=as_given)


def mart(
    spark: SparkSession,
    silver_db: str,
    gold_path: str,
    dimensions: list[str],
    measures: list[str],
) -> None:
    """Rebuild a Gold mart of named measures, such as receita, grouped by any Silver columns."""
    marts.build_mart(
        _read_valid_silver_sales(spark, silver_db),
        Table(spark, gold_path),
        dimensions,
        measures,
    )


def top_customers(
    spark: SparkSession,
    bronze_db: str,
    silver_db: str,
    gold_path: str,
    count: int = 100,
) -> None:
    """Rebuild the Gold table of top customers by revenue."""
    customers = read_entity(spark, bronze_db, CUSTOMERS)
    top_df = marts.get_top_customers(
        _read_valid_silver_sales(spark, silver_db), customers, count
    )
    Table(spark, gold_path).write(top_df, "replace")


def star(
    spark: SparkSession,
    bronze_db: str,
    silver_db: str,
    gold_root: str,
    gold_db: str | None = None,
) -> None:
    """Rebuild the sales fact table and its customer and product dimensions for BI tools."""
    dimensions = get_dimensions(BronzeRows.from_catalog(spark, bronze_db))
    Star.at(spark, gold_root, gold_db).rebuild(
        _read_valid_silver_sales(spark, silver_db), dimensions
    )


def customer_history(
    spark: SparkSession, bronze_db: str, silver_db: str, gold_path: str
) -> None:
    """Rebuild the Gold customer history table, with sales aggregated per customer version."""
    versions = build_customer_versions(read_entity(spark, bronze_db, CUSTOMERS))
    sales_by_version = aggregate_sales_by_version(
        versions, _read_valid_silver_sales(spark, silver_db)
    )
    Table(spark, gold_path).write(sales_by_version, "replace")


def check(
    spark: SparkSession,
    table: str,
    on_fail: FailureMode = "block",
    rules_path: str | None = None,
) -> None:
    """Validate a catalog table against a rules file, defaulting to the sales rules."""
    df = catalog.read_table(spark, table)
    rules = get_applicable_rules(_load_rules(spark, rules_path), df, table)
    log.info("%s: %s", table, run_quality_gate(df, list(rules.values()), on_fail))


def check_loads(
    spark: SparkSession, tables: list[str], rules_path: str, history_path: str
) -> None:
    """Validate each load of the given catalog tables against a rules file and store the results."""
    rules = read_rules(spark, rules_path)
    dfs_by_table = {table: catalog.read_table(spark, table) for table in tables}
    record_load_results(dfs_by_table, rules, Table(spark, history_path))


def sql(spark: SparkSession, query: str, max_scan_mb: int | None = None) -> DataFrame:
    """Run a SQL query on catalog tables, rejecting it if it would exceed the scan limit."""
    result = spark.sql(query)
    return (
        result
        if max_scan_mb is None
        else enforce_scan_limit(result, max_scan_mb * MEBIBYTE)
    )


def report(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    """Run a built-in job or report on a dataset folder."""
    return find_report(name)(spark, dataset)


def versions(spark: SparkSession, path: str) -> DataFrame:
    """List a table's versions, newest first."""
    return list_versions(Table(spark, path)).sort("version", ascending=False)


def export(spark: SparkSession, path: str, output_path: str, version: int) -> None:
    """Export an earlier version of a table to a new folder."""
    table = Table(spark, path)
    write_parquet(read_version(table, version), output_path, table.partition_by)


def verify(spark: SparkSession, path: str, table: str) -> None:
    """Fail unless a catalog table has exactly the same rows as the files at a path."""
    read_verified_by_path(Table(spark, path, table))


def health(spark: SparkSession, path: str) -> DataFrame:
    """Show file statistics for a table's partitions, flagging fragmented or undersized ones."""
    return report_file_health(spark, path)


def compact(spark: SparkSession, path: str, target_mb: int = 128) -> None:
    """Compact a table's small files."""
    compaction.compact(Table(spark, path), target_mb * MEBIBYTE)


def expire(
    spark: SparkSession, path: str, today: date, after_days: int = 365
) -> DataFrame:
    """Drop a Bronze table's expired partitions and show the storage tier of each load date."""
    return apply_retention(
        Table(spark, path), today, RetentionPolicy(expired=after_days)
    )


def purgeable(spark: SparkSession, path: str, keep_versions: int = 1) -> None:
    """Print the folders of a table's superseded files, for the storage system to expire."""
    for folder in list_expired_folders(Table(spark, path), keep_versions):
        print(folder)


def generate(
    spark: SparkSession,
    landing: str,
    day: date,
    sales: int = 2000,
    customers: int = 100,
    products: int = 40,
    dirty: float = 0.0,
    seed: int = 42,
    personal_data: bool = False,
) -> None:
    """Write one day of synthetic CSV files to the landing zone, for demos or load testing."""
    sizes = synthetic.DatasetSizes(sales, customers, products)
    synthetic.write_landing_day(spark, landing, day, sizes, dirty, seed, personal_data)


COMMANDS = (
    run,
    unlock,
    account,
    dictionary,
    bronze,
    silver,
    gold,
    extract,
    reset_bookmark,
    infer_csv,
    flatten_json,
    discover,
    catch_up,
    backfill,
    correct,
    delete,
    refresh_gold,
    stream,
    stream_orders,
    orders,
    quarantine,
    release,
    audit_erasure,
    mask_customers,
    mart,
    top_customers,
    star,
    customer_history,
    check,
    check_loads,
    sql,
    report,
    versions,
    export,
    verify,
    health,
    compact,
    expire,
    purgeable,
    generate,
)
