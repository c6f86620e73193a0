"""Erasure audits that locate data still stored for customers who requested deletion."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    when,
)

from strata.errors import require_parameters
from strata.model import CUSTOMERS, MONTH_COLUMNS
from strata.operators.changes import union_by_name
from strata.operators.joins import prefilter_unless_broadcastable
from strata.plans.size import broadcast_if_small
from strata.storage.history import read_retained_versions
from strata.storage.table import Table

_CUSTOMER_KEY = CUSTOMERS.key
_LOCATION_COLUMNS = ("layer", "tabela", "partition_name")


class AuditedTable(NamedTuple):
    """A table with an ``id_cliente`` column, and the layer and name to report it under."""

    layer: str
    name: str
    table: Table


def count_unerased_rows(
    tables: Sequence[AuditedTable], requests_df: DataFrame
) -> DataFrame:
    """Count unerased rows and customers per layer, table and partition, with the earliest request.

    Retained table versions are reported under the ``history`` layer. Requests that identify only
    a sale are ignored. No table is modified.
    """
    require_parameters(tables=tables)
    requesters_df = (
        requests_df.dropna(subset=_CUSTOMER_KEY)
        .groupBy(_CUSTOMER_KEY)
        .agg(F.min("pedido_ts").alias("asked"))
    )
    customer_id = col(_CUSTOMER_KEY).try_cast("bigint")
    stored_df = union_by_name(
        df.select(
            lit(report_layer), lit(name), _partition_name(table), customer_id
        ).toDF(*_LOCATION_COLUMNS, _CUSTOMER_KEY)
        for layer, name, table in tables
        for report_layer, df in (
            (layer, table.read()),
            ("history", read_retained_versions(table)),
        )
        if df is not None
    )
    counts_df = (
        prefilter_unless_broadcastable(stored_df, requesters_df, _CUSTOMER_KEY)
        .groupBy(*_LOCATION_COLUMNS, _CUSTOMER_KEY)
        .count()
    )
    return (
        counts_df.join(broadcast_if_small(requesters_df), _CUSTOMER_KEY)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_customers"),
            F.min("asked").alias("first_request"),
        )
    )


def _partition_name(table: Table) -> Column:
    if tuple(table.partition_by) == MONTH_COLUMNS:
        return when(isnull("ano"), "undated").otherwise(
            format_string("%04d-%02d", *MONTH_COLUMNS)
        )
    values = [col(name).cast("string") for name in table.partition_by]
    return concat_ws("/", *values) if values else lit("all")
