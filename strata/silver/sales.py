"""Bronze-to-Silver transformations shared by all jobs and reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, trim, year

from strata.bronze.rows import BronzeRows
from strata.functions.columns import any_of
from strata.functions.money import line_total_cents, to_amount, to_cents
from strata.functions.times import month_partition_columns
from strata.model import (
    CUSTOMERS,
    MONTH_COLUMNS,
    UNKNOWN_CATEGORY,
    UNKNOWN_REGION,
    PRODUCTS,
    SALES,
    Entity,
)
from strata.operators.dedup import latest_by_key
from strata.operators.joins import grouped_lookup_join, lookup_join
from strata.plans.size import estimated_bytes, fits_broadcast
from strata.session import get_shuffle_partitions
from strata.storage.layout import Layout, as_given, balanced, count_rows_per_partition
from strata.storage.scratch import materialize

SILVER_COLUMNS = (
    "id_venda",
    "id_cliente",
    "id_produto",
    "data_venda",
    "dt",
    "canal",
    "cliente_nome",
    "cliente_regiao",
    "produto_categoria",
    "produto_marca",
    "quantidade",
    "valor_unit",
    "valor_total",
    "is_valid",
    "ano",
    "mes",
    "ingestao_ts",
)

# Silver also stores the untrimmed channel, so that an incremental merge ranks an incoming version
# against the stored one exactly as a full rebuild would.
RAW_CHANNEL = "_canal_as_loaded"

# The sale columns before enrichment, and the subset that amounts depend on.
LOADED_COLUMNS = (*SALES.columns, "ingestao_ts")
PRICING_COLUMNS = (
    "id_venda",
    "id_cliente",
    "id_produto",
    "quantidade",
    "valor_unit",
    "data_venda",
)

# Target size of a task that joins dimensions and writes. Each task writes one file per month.
_MIN_TASK_SALES = 250_000
_MAX_TASK_SALES = 1_000_000
_MONTHS_PER_TASK = 4
_SPARSE_MONTH_FRACTION = 0.01


def get_current_records(
    entity: Entity,
    bronze: DataFrame,
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record per key, selecting ``columns`` (default: the entity's columns).

    ``aggregates`` are computed over all versions of each key, using the same columns.
    """
    columns = entity.columns if columns is None else columns
    order = entity.precedence(columns)
    latest = latest_by_key(
        bronze.select(entity.key, *order), [entity.key], order, **aggregates
    )
    return latest.select(*columns, *aggregates)


def get_invalid_conditions() -> dict[str, Column]:
    """Return the conditions that invalidate a sale, keyed by reason.

    An unknown customer or a missing product does not make a sale invalid.
    """
    return {
        "total_missing": col("cents").isNull(),
        "total_not_positive": col("cents") <= 0,
        "customer_missing": col("id_cliente").isNull(),
        "date_missing": col("data_venda").isNull(),
    }


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Add the total (``cents``, ``valor_total``), the date and month columns, and ``is_valid``."""
    priced = sales.withColumn(
        "cents", line_total_cents(col("quantidade"), col("valor_unit"))
    )
    return priced.withColumns(
        {
            "valor_total": to_amount(col("cents")),
            "dt": col("data_venda").cast("date"),
            **month_partition_columns(),
            "is_valid": ~any_of(get_invalid_conditions().values()),
        }
    )


def get_current_sales(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each sale's latest version with derived columns and any Bronze ``extra_columns``."""
    return with_derived_columns(
        get_current_records(SALES, bronze, [*PRICING_COLUMNS, *extra_columns])
    )


def filter_current_sales(bronze: DataFrame, condition: Column) -> DataFrame:
    """Return the current sales that match a highly selective ``condition`` on Bronze columns.

    Filtering before deduplication could return a stale version. Instead, the filter selects the
    ids with any matching version, and only those ids are deduplicated and filtered again.
    """
    candidate_ids = materialize(bronze.filter(condition).select(SALES.key).distinct())
    versions = lookup_join(
        bronze.select(*PRICING_COLUMNS, "ingestao_ts"),
        candidate_ids,
        SALES.key,
        "left_semi",
    )
    return get_current_sales(versions).filter(condition)


def get_valid_sales(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the current sales that are valid, never falling back to an older valid version."""
    return get_current_sales(bronze, *extra_columns).filter("is_valid")


def with_cents(silver: DataFrame) -> DataFrame:
    """Add the total in ``cents`` back to stored Silver rows so that sums are exact."""
    return silver.withColumn("cents", to_cents(col("valor_total")))


@dataclass(frozen=True)
class Labels:
    """Dimension attributes for enriching sales: one row per ``key``, plus defaults for nulls."""

    rows: DataFrame
    key: str
    defaults: dict[str, str]

    @classmethod
    def of_customers(cls, bronze: DataFrame) -> "Labels":
        rows = get_current_records(CUSTOMERS, bronze).toDF(
            "id_cliente", "cliente_nome", "cliente_regiao"
        )
        return cls(rows, CUSTOMERS.key, {"cliente_regiao": UNKNOWN_REGION})

    @classmethod
    def of_products(cls, bronze: DataFrame) -> "Labels":
        rows = get_current_records(PRODUCTS, bronze).toDF(
            "id_produto", "produto_categoria", "produto_marca"
        )
        return cls(rows, PRODUCTS.key, {"produto_categoria": UNKNOWN_CATEGORY})

    def of(self, ids: DataFrame) -> DataFrame:
        """Return the dimension rows for the keys in ``ids``, with defaults applied."""
        distinct_keys = ids.select(self.key).distinct()
        return self.rows.join(distinct_keys, self.key, "left_semi").fillna(
            self.defaults
        )

    def attach(self, sales: DataFrame, skew_from: DataFrame | None = None) -> DataFrame:
        """Left join the dimension attributes to ``sales`` without dropping or duplicating rows."""
        return lookup_join(sales, self.rows, self.key, skew_from=skew_from).fillna(
            self.defaults
        )


def get_dimensions(bronze: BronzeRows) -> tuple[Labels, Labels]:
    return Labels.of_customers(bronze.customers), Labels.of_products(bronze.products)


def join_dimensions(
    sales: DataFrame, labels: Sequence[Labels], skew_from: DataFrame | None = None
) -> DataFrame:
    """Join each dimension in ``labels`` to ``sales``. See ``lookup_join`` for ``skew_from``."""
    skew_from = sales if skew_from is None else skew_from
    for dimension in labels:
        sales = dimension.attach(sales, skew_from)
    return sales


def enrich_sales(
    sales: DataFrame, labels: Sequence[Labels], skew_from: DataFrame | None = None
) -> DataFrame:
    """Convert sales to the Silver schema: join dimensions, trim the channel and flag validity."""
    return _select_silver_columns(
        join_dimensions(sales.select(*LOADED_COLUMNS), labels, skew_from)
    )


def enrich_sales_by_month(
    sales: DataFrame, labels: Sequence[Labels], versions: DataFrame
) -> tuple[DataFrame, Layout]:
    """Return the ``enrich_sales`` rows and the layout to apply for a month-partitioned write.

    A dimension too large to broadcast is joined with a shuffle that also partitions the sales by
    month, which avoids shuffling the much wider result. This is skipped if the replicated
    dimension rows would outnumber the sales. Tasks are sized from ``versions``, the source of
    ``sales`` before deduplication.
    """
    large_dims = [
        dimension for dimension in labels if not fits_broadcast(dimension.rows)
    ]
    versions_with_month = versions.withColumns(month_partition_columns())
    row_counts = (
        count_rows_per_partition(versions_with_month, MONTH_COLUMNS).values()
        if large_dims
        else ()
    )
    if (n_sales := sum(row_counts)) >= _MIN_TASK_SALES:
        *other_large_dims, largest_dim = sorted(
            large_dims, key=lambda dimension: estimated_bytes(dimension.rows)
        )
        sparse_threshold = max(row_counts) * _SPARSE_MONTH_FRACTION
        n_groups = ceil(
            sum(count > sparse_threshold for count in row_counts) / _MONTHS_PER_TASK
        )
        if (n_groups - 1) * largest_dim.rows.count() <= n_sales:
            parallelism = min(
                get_shuffle_partitions(sales.sparkSession), n_sales / _MIN_TASK_SALES
            )
            tasks_per_group = ceil(
                max(parallelism, n_sales / _MAX_TASK_SALES) / n_groups
            )
            month_index = 12 * year("data_venda") + month("data_venda")
            joined = join_dimensions(
                sales.select(*LOADED_COLUMNS), other_large_dims, versions
            )
            joined = grouped_lookup_join(
                joined,
                largest_dim.rows,
                largest_dim.key,
                month_index,
                n_groups,
                tasks_per_group,
                versions,
            )
            broadcast_dims = [
                dimension for dimension in labels if dimension not in large_dims
            ]
            return (
                _select_silver_columns(
                    join_dimensions(
                        joined.fillna(largest_dim.defaults), broadcast_dims, versions
                    )
                ),
                as_given,
            )
    return enrich_sales(sales, labels, versions), balanced


def _select_silver_columns(joined: DataFrame) -> DataFrame:
    enriched = with_derived_columns(joined)
    trimmed = enriched.withColumns({RAW_CHANNEL: col("canal"), "canal": trim("canal")})
    return trimmed.select(*SILVER_COLUMNS, RAW_CHANNEL)


def build_silver_rows(versions: DataFrame, labels: Sequence[Labels]) -> DataFrame:
    """Build one Silver row per sale id from its latest version."""
    return enrich_sales(
        get_current_records(SALES, versions, LOADED_COLUMNS), labels, skew_from=versions
    )
