"""Slowly changing customer dimension (SCD Type 2) that tracks name and region."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, desc, greatest, lag, lead, lit, struct

from strata.gold.marts import summarize
from strata.model import CUSTOMERS
from strata.operators.changes import union_labelled
from strata.operators.dedup import latest_by_key
from strata.operators.sequences import with_window_columns
from strata.storage.scratch import materialize

_KEY = CUSTOMERS.key
_TRACKED_COLUMNS = ("nome", "regiao")


def build_customer_versions(bronze: DataFrame) -> DataFrame:
    """Build each customer's versions, numbered from 1, with ``valid_from`` and ``valid_to``.

    Duplicates within a load resolve to the greatest name and region. A load with unchanged values
    creates no new version, but reverting to earlier values does.
    """
    dedup_keys = [_KEY, "ingestao_ts"]
    snapshots = latest_by_key(
        bronze.select(*dedup_keys, *_TRACKED_COLUMNS), dedup_keys, _TRACKED_COLUMNS
    )
    tracked_values = struct(*_TRACKED_COLUMNS)

    def detect_changes(window: WindowSpec) -> dict[str, Column]:
        return {"changed": ~tracked_values.eqNullSafe(lag(tracked_values).over(window))}

    def derive_valid_to(window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": lead("ingestao_ts").over(window)}

    window_args = [_KEY], ["ingestao_ts"]
    changed_rows = with_window_columns(
        snapshots, *window_args, nearby=detect_changes, before=1
    ).filter("changed")
    versions = with_window_columns(
        changed_rows,
        *window_args,
        running={"version": lit(1)},
        nearby=derive_valid_to,
        after=1
    )
    valid_from = col("ingestao_ts").alias("valid_from")
    return versions.select(
        _KEY, col("version").cast("int"), *_TRACKED_COLUMNS, valid_from, "valid_to"
    )


def aggregate_sales_by_version(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the count and revenue of the valid ``sales`` in each version's validity period.

    Sales that predate a customer's first version are attributed to it. Versions and sales are
    unioned and ordered by time, so a sale never matches more than one version.
    """
    versions = materialize(versions)
    version_starts = versions.select(_KEY, col("valid_from").alias("data_venda"))
    events = union_labelled(
        {1: version_starts, 0: sales.select(_KEY, "data_venda", "cents")}, "opens"
    )
    order_by = ["data_venda", desc("opens"), "cents"]
    versioned_events = with_window_columns(
        events, [_KEY], order_by, running={"opened": col("opens")}
    )
    version = greatest("opened", lit(1)).cast("int").alias("version")
    totals = summarize(
        versioned_events.filter("opens = 0"), [_KEY, version], ["qtd_vendas", "receita"]
    )
    return versions.join(totals, [_KEY, "version"], "left").fillna(
        0, ["qtd_vendas", "receita"]
    )
