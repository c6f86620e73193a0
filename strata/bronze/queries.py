"""Jobs and queries on the raw tables of a dataset folder."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from strata.bronze.csv_checks import detect_schema_drift, infer_types
from strata.bronze.orders import load_orders, explode_order_items
from strata.bronze.watermarks import Increment, extract_increments
from strata.functions.custom import per_batch, per_value
from strata.functions.money import apply_discount
from strata.functions.times import timestamp_ntz_literal
from strata.model import ENTITIES, SALES, Entity
from strata.operators.changes import union_by_name, union_labelled
from strata.operators.dedup import deduplicate_by_key, as_of, count_row_occurrences
from strata.operators.projection import ColumnMapping, apply_mapping, apply_null_policy
from strata.operators.sampling import preview, sample_by_key
from strata.session import run_concurrently
from strata.sources.csv_files import CsvFiles
from strata.sources.dataset import load
from strata.storage.layout import as_given
from strata.storage.scratch import new_scratch_path
from strata.storage.table import Table

ENGLISH_SALES_MAPPINGS = (
    ColumnMapping("id_venda", "sale_id", "string"),
    ColumnMapping("id_cliente", "customer_id", "bigint"),
    ColumnMapping("quantidade", "quantity", "tinyint"),
    ColumnMapping("valor_unit", "unit_price", "decimal(18,2)"),
    ColumnMapping("data_venda", "sale_date", "date"),
    ColumnMapping("canal", "channel", "string"),
    ColumnMapping("batch_id", "batch_number", "bigint"),
)


def _load_sales(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return load(spark, folder, SALES.name).select(*SALES.columns, *extra)


def bronze_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return five raw sales with their source file and the table's row count."""
    return preview(_load_sales(spark, folder, "arquivo_origem"))


def sample_sales(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of sales, including all versions of each sampled sale."""
    return sample_by_key(
        _load_sales(spark, folder, "ingestao_ts"), [SALES.key], fraction, seed
    )


def distinct_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct sale rows with the number of times each was loaded."""
    return count_row_occurrences(_load_sales(spark, folder))


def dedup_any_per_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by sale id, keeping an arbitrary row for each."""
    return deduplicate_by_key(_load_sales(spark, folder, "ingestao_ts"), [SALES.key])


def sales_as_of(
    spark: SparkSession, folder: str, moment: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the sales ingested up to ``moment``."""
    sales = _load_sales(spark, folder, "ingestao_ts", "arquivo_origem", "batch_id")
    snapshot = as_of(
        sales,
        [SALES.key],
        SALES.precedence(sales.columns),
        timestamp_ntz_literal(moment),
    )
    return snapshot.drop("arquivo_origem")


def apply_column_mapping(
    spark: SparkSession,
    folder: str,
    mapping: tuple[ColumnMapping, ...] = ENGLISH_SALES_MAPPINGS,
) -> DataFrame:
    """Rename and cast the raw sales columns according to ``mapping``."""
    return apply_mapping(load(spark, folder, SALES.name), mapping)


def null_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw sales with a null quantity and fill null prices with 0."""
    return apply_null_policy(
        _load_sales(spark, folder), ["quantidade"], {"valor_unit": 0}
    )


def custom_discount_rule(
    spark: SparkSession, folder: str, factor: float = 0.9
) -> DataFrame:
    """Discount each price with both a per-value and a vectorised Python UDF."""
    price = col("valor_unit")
    return load(spark, folder, SALES.name).select(
        SALES.key,
        price,
        per_value(lambda value: value * factor, price).alias("com_desc"),
        per_batch(lambda values: values * factor, price).alias("com_desc_batch"),
    )


def discounted_prices(
    spark: SparkSession, folder: str, factor: float = 0.9
) -> DataFrame:
    """Discount each price with a built-in expression. Prefer this to the equivalent UDFs."""
    price = col("valor_unit")
    sales = load(spark, folder, SALES.name)
    return sales.select(
        SALES.key, price, apply_discount(price, factor).alias("com_desc")
    )


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each landing file from its values."""
    return infer_types(CsvFiles.from_line_table(load(spark, folder, "landing_csv")))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift between each landing file and its table."""
    lines = load(spark, folder, "landing_csv")

    def detect_drift(entity: Entity) -> DataFrame:
        files = CsvFiles.from_line_table(lines.filter(col("tabela") == entity.name))
        return detect_schema_drift(files, entity)

    return union_by_name(
        run_concurrently(spark, [partial(detect_drift, entity) for entity in ENTITIES])
    )


def json_orders_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest order messages and return each once, as ok (order table) or corrupt (quarantine)."""
    orders = Table.scratch(spark)
    quarantine = Table.scratch(spark)
    load_orders(load(spark, folder, "landing_json"), orders, quarantine)
    valid_df = orders.read()
    combined_df = union_labelled(
        {"ok": valid_df, "corrupt": quarantine.read()}, "status"
    )
    return combined_df.select(*valid_df.columns[:2], "status", *valid_df.columns[2:])


def json_relationalize_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write the items of all order messages to a child table and read it back."""
    items = explode_order_items(load(spark, folder, "landing_json"))
    return Table.scratch(spark).write(items, "replace", layout=as_given).read()


def copy_control_table(spark: SparkSession, folder: str) -> Table:
    """Create a writable copy of the dataset's watermark control table."""
    return Table.scratch(spark).write(load(spark, folder, "controle_carga"), "append")


def watermark_extract(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Run consecutive extractions and report each table's watermarks and increment size."""

    def summarize(increment: Increment) -> DataFrame:
        return increment.rows.agg(
            timestamp_ntz_literal(increment.old_mark).alias("old_mark"),
            timestamp_ntz_literal(increment.new_mark).alias("new_mark"),
            count("*").alias("n_rows"),
            count_distinct("batch_id").alias("n_batches"),
        )

    sources = {entity.name: load(spark, folder, entity.name) for entity in ENTITIES}
    control_table = copy_control_table(spark, folder)
    output_root = new_scratch_path(spark)
    reports = {}
    for run in range(1, runs + 1):
        increments = extract_increments(sources, control_table, output_root)
        reports[run] = union_labelled(
            {n: summarize(i) for n, i in increments.items()}, "tabela"
        )
    return union_labelled(reports, "run")
