"""Timestamp helpers. The lake stores naive UTC times, so the session time zone has no effect."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, year

EPOCH = datetime(1970, 1, 1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp and as_utc(timestamp).isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, unaffected by daylight saving time."""
    return (end - start).cast("bigint")


def month_partition_columns(timestamp_column: str = "data_venda") -> dict[str, Column]:
    """Derive the ``ano`` and ``mes`` partition columns from a timestamp, for ``withColumns``."""
    return {"ano": year(timestamp_column), "mes": month(timestamp_column)}
