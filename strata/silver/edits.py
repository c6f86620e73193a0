"""Corrections and deletion requests, stored separately from Silver so they survive reprocessing.

The latest version of a sale across all loads and corrections is used, and corrections win timestamp
ties. If a deletion request matches the sale or that version's customer, the sale is removed with no
fallback to an earlier version.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from strata.model import CUSTOMERS, SALES
from strata.operators.changes import missing_from, union_labelled
from strata.operators.dedup import latest_by_key
from strata.operators.joins import (
    lookup_join,
    prefilter_unless_broadcastable,
    bloom_prefilter,
)
from strata.plans.size import broadcast_if_small, estimated_bytes
from strata.silver.sales import LOADED_COLUMNS, get_current_records
from strata.storage.table import Table

DELETION_KEYS = (SALES.key, CUSTOMERS.key)

# At or above this size, it is cheaper to find duplicate IDs before shuffling full rows.
_LARGE_LOAD_BYTES = 16 << 20


@dataclass(frozen=True)
class StoredEdits:
    corrections: Table
    requests: Table

    @classmethod
    def of(cls, silver: Table) -> "StoredEdits":
        """Reference ``<path>_correcoes`` and ``<path>_exclusoes``, which need not exist yet."""
        return cls(
            *(
                Table(silver.spark, f"{silver.path}_{n}")
                for n in ("correcoes", "exclusoes")
            )
        )

    def add_corrections(self, corrections: DataFrame) -> None:
        _append_new(self.corrections, corrections.select(*LOADED_COLUMNS))

    def add_requests(self, requests: DataFrame) -> None:
        _append_new(self.requests, requests.select(*DELETION_KEYS))

    def latest(self, loaded_sales: DataFrame) -> DataFrame:
        """Return the latest version of each sale in ``loaded_sales`` or the stored corrections."""
        corrections = self.corrections.read() if self.corrections.exists else None
        return _get_latest_sales(
            loaded_sales, corrections, estimated_bytes(loaded_sales)
        )

    def latest_of_arrived(
        self, incoming_sales: DataFrame, bronze: DataFrame | None
    ) -> DataFrame:
        """Return the latest version of each incoming sale, for comparison with Silver.

        Versions removed by a customer deletion request are no longer in Silver, so they are looked
        up in ``bronze``.
        """
        incoming_ids = incoming_sales.select(SALES.key)

        def filter_to_incoming_ids(df: DataFrame) -> DataFrame:
            df = prefilter_unless_broadcastable(
                df.select(*LOADED_COLUMNS), incoming_ids, SALES.key
            )
            return df.join(broadcast_if_small(incoming_ids), SALES.key, "left_semi")

        loaded_sales = incoming_sales.select(*LOADED_COLUMNS)
        if bronze is not None and self.requests.exists:
            deleted_customers = self._requested(CUSTOMERS.key)
            candidates = prefilter_unless_broadcastable(
                bronze.select(*LOADED_COLUMNS), deleted_customers, CUSTOMERS.key
            )
            deleted_sales = lookup_join(
                filter_to_incoming_ids(candidates),
                deleted_customers,
                CUSTOMERS.key,
                "left_semi",
            )
            loaded_sales = loaded_sales.unionByName(deleted_sales)
        corrections = (
            filter_to_incoming_ids(self.corrections.read())
            if self.corrections.exists
            else None
        )
        return _get_latest_sales(
            loaded_sales, corrections, estimated_bytes(incoming_sales)
        )

    def without_deleted(
        self, sales: DataFrame, skew_from: DataFrame | None = None
    ) -> DataFrame:
        """Exclude sales that match a deletion request; see ``lookup_join`` for ``skew_from``."""
        columns = sales.columns
        skew_from = sales if skew_from is None else skew_from
        for key in DELETION_KEYS if self.requests.exists else ():
            sales = lookup_join(
                sales, self._requested(key), key, "left_anti", skew_from=skew_from
            )
        return sales.select(*columns)

    def _requested(self, key: str) -> DataFrame:
        return self.requests.read().select(key).dropna().distinct()


def _append_new(table: Table, df: DataFrame) -> None:
    table.write(missing_from(df, table.read()) if table.exists else df, "append")


def _get_latest_sales(
    loaded_sales: DataFrame, corrections: DataFrame | None, size_bytes: int
) -> DataFrame:
    """Keep each sale's latest version. In large loads, most non-duplicates skip the shuffle."""
    if size_bytes < _LARGE_LOAD_BYTES:
        return _resolve_versions(loaded_sales, corrections)
    loaded_sales = loaded_sales.select(*LOADED_COLUMNS)
    versions = (
        loaded_sales if corrections is None else loaded_sales.unionByName(corrections)
    )
    duplicate_ids = versions.groupBy(SALES.key).count().filter("count > 1")
    unique_sales = bloom_prefilter(
        loaded_sales, duplicate_ids, SALES.key, how="left_anti", fine=True
    )
    return unique_sales.unionByName(
        _resolve_versions(
            bloom_prefilter(loaded_sales, duplicate_ids, SALES.key, fine=True),
            corrections,
        )
    )


def _resolve_versions(
    loaded_sales: DataFrame, corrections: DataFrame | None
) -> DataFrame:
    if corrections is None:
        return get_current_records(SALES, loaded_sales, LOADED_COLUMNS)
    versions = union_labelled(
        {0: loaded_sales.select(*LOADED_COLUMNS), 1: corrections}, "_corrected"
    )
    ingestion_ts, *tiebreakers = SALES.precedence()
    latest = latest_by_key(
        versions, [SALES.key], [ingestion_ts, "_corrected", *tiebreakers]
    )
    return latest.select(*LOADED_COLUMNS)
