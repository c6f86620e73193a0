"""Estimating and limiting how much data a query scans."""

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from strata.errors import LakeError


class ScanTooLargeError(LakeError):
    """Raised when a query would exceed the scan size limit."""


class ScanSize(NamedTuple):
    files: int
    bytes: int


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def scan_size(df: DataFrame) -> ScanSize:
    """Return the count and size of files scanned after partition pruning, including subqueries.

    For Parquet the size is an upper bound, as unused columns and row groups are skipped.
    """
    execution = df._jdf.queryExecution()
    planner = execution.sparkSession().sessionState().planner()
    subqueries = _seq_to_list(execution.optimizedPlan().subqueriesAll())
    plans = [
        execution.sparkPlan(),
        *(planner.plan(subquery).next() for subquery in subqueries),
    ]
    scans = [
        leaf.selectedPartitions()
        for plan in plans
        for leaf in _seq_to_list(plan.collectLeaves())
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    num_files = sum(scan.totalNumberOfFiles() for scan in scans)
    return ScanSize(num_files, sum(scan.totalFileSize() for scan in scans))


def enforce_scan_limit(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return ``df``, or raise before reading any data if its scan size exceeds ``max_bytes``."""
    num_files, num_bytes = scan_size(df)
    if num_bytes > max_bytes:
        raise ScanTooLargeError(
            f"the query would open {num_files} files of {num_bytes} bytes; limit {max_bytes}"
        )
    return df
