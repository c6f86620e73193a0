"""Retention policy and partition expiration for Bronze tables."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from strata.errors import SchemaMismatchError
from strata.model import LOAD_DATE_COLUMNS
from strata.session import create_local_dataframe
from strata.storage.layout import count_rows_per_partition
from strata.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionPolicy:
    """Minimum age, in days, at which an ingestion-date partition enters each storage tier."""

    infrequent: int = 30
    archive: int = 90
    expired: int = 365

    def tier(self, age_days: int) -> str:
        thresholds = {
            "expired": self.expired,
            "archive": self.archive,
            "infrequent": self.infrequent,
        }
        return next(
            (tier for tier, min_age in thresholds.items() if age_days >= min_age),
            "standard",
        )


def apply_retention(
    bronze: Table, today: date, policy: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Drop expired ingestion-date partitions and report each date's tier and row counts.

    Expiration is determined from partition names alone, without reading or rewriting any rows.
    """
    if tuple(bronze.partition_by) != LOAD_DATE_COLUMNS:
        raise SchemaMismatchError(
            f"{bronze.path} is not partitioned by {LOAD_DATE_COLUMNS[0]}"
        )
    counts_before = count_rows_per_partition(bronze.read(), LOAD_DATE_COLUMNS)
    partition_dates = {
        (day,): date.fromisoformat(day) for (day,) in bronze.partitions if day
    }
    partition_ages = {
        partition: (today - day).days for partition, day in partition_dates.items()
    }
    if expired := [
        partition
        for partition, age in partition_ages.items()
        if policy.tier(age) == "expired"
    ]:
        bronze.drop_partitions(expired)
    log.info(
        "%s: dropped %d of %d load days",
        bronze.path,
        len(expired),
        len(partition_dates),
    )

    counts_after = count_rows_per_partition(bronze.read(), LOAD_DATE_COLUMNS)
    rows = [
        (
            partition_dates[partition],
            age,
            policy.tier(age),
            counts_before.get(partition, 0),
            counts_after.get(partition, 0),
        )
        for partition, age in partition_ages.items()
    ]
    schema = (
        "dt_ingestao date, age_days int, tier string, n_before bigint, n_after bigint"
    )
    return create_local_dataframe(bronze.spark, rows, schema)
