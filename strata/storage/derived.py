"""Derived tables that are refreshed incrementally from a source table, by partition."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from strata.plans.metrics import MetricsObserver
from strata.storage.layout import Partition
from strata.storage.table import Table

log = logging.getLogger(__name__)

SOURCE_VERSION_KEY = "source_write"


def find_stale_partitions(source: Table, target: Table) -> set[Partition]:
    """Return partitions that may be stale: all, unless ``follow`` recorded a source version."""
    synced_version = target.progress.get(SOURCE_VERSION_KEY)
    if synced_version is None or source.last_write is None:
        return source.partitions | (target.partitions if target.exists else set())
    return source.changed_partitions(synced_version)


def follow(
    source: Table, target: Table, derive: Callable[[DataFrame], DataFrame]
) -> Table:
    """Recompute the partitions that any job has changed in the source since the last refresh.

    ``derive`` must preserve the partition columns. Partitions with no output rows are dropped.
    """
    stale = find_stale_partitions(source, target)
    progress = {SOURCE_VERSION_KEY: source.number}
    if target.exists and not stale:
        return target.note_progress(progress)
    observer = MetricsObserver(derive(source.read(stale)))
    options = {"partitions": stale, "progress": progress}
    target.write(observer.frame, "replace_partitions", source.partition_by, **options)
    log.info(
        "%s: wrote %d rows for %d partitions", target.path, observer.get(), len(stale)
    )
    return target
