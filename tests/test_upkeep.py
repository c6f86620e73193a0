"""Tests for file health, compaction, retention and scan costs."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from strata.bronze.rows import BronzeRows
from strata.errors import SchemaMismatchError
from strata.gold.dashboard import write_gold
from strata.model import LOAD_DATE_COLUMNS
from strata.plans.scans import ScanTooLargeError, enforce_scan_limit, scan_size
from strata.session import create_local_dataframe
from strata.silver.rebuild import write_silver
from strata.storage.history import list_expired_folders
from strata.storage.layout import as_given, write_parquet
from strata.storage.table import Table
from strata.upkeep.compaction import compact
from strata.upkeep.health import report_file_health
from strata.upkeep.retention import apply_retention
from strata.upkeep.scan_costs import compare_revenue_scan_costs
from tests.builders import inject_task_failure
from tests.compare import read_by_path, list_data_folders, rows, values
from tests.costs import measure_execution

TODAY = date(2026, 8, 4)


@pytest.fixture
def fragmented(spark, table):
    """Return a table written as plain Parquet: one file in partition 0, six in the null partition."""
    df = spark.range(6000, numPartitions=6).withColumn("part", when(col("id") < 10, 0))
    write_parquet(df, table.path, ["part"], layout=as_given)
    return table


def test_compaction_merges_only_fragmented_partitions(spark, fragmented):
    def get_file_health():
        return rows(report_file_health(spark, fragmented.path).drop("n_bytes"))

    assert get_file_health() == [
        (None, 6, 5990, 990, 1000, True, True),
        (0, 1, 10, 10, 10, False, True),
    ]
    assert compact(fragmented) == {(None,)}
    assert compact(fragmented) == set()
    assert get_file_health()[0] == (None, 1, 5990, 5990, 5990, False, True)
    assert list_data_folders(fragmented) == [
        "part=0",
        "part=__HIVE_DEFAULT_PARTITION__",
    ]
    assert values(read_by_path(fragmented), "id") == list(range(6000))


def test_compaction_splits_large_partition_by_target_size(fragmented):
    partition_bytes = sum(values(fragmented.files().filter("part IS NULL"), "length"))
    compact(fragmented, target_bytes=partition_bytes // 3)
    assert values(fragmented.files(), "part") == [None, None, None, 0]


@pytest.mark.parametrize("part", [None, "a b/%c"])
def test_compaction_does_not_shuffle_large_partitions(spark, table, monkeypatch, part):
    monkeypatch.setattr("strata.upkeep.compaction._OWN_JOB_BYTES", 10_000)
    partition_expr = when(col("id") % 500 == 0, "few").otherwise(lit(part))
    df = spark.range(6000, numPartitions=6).withColumn("part", partition_expr)
    table.write(df, "append", ["part"], layout=as_given)
    assert measure_execution(spark, lambda: compact(table)).shuffled_rows < 100
    assert values(table.files(), "part") == [part, "few"]
    assert rows(read_by_path(table)) == rows(df)


def test_compaction_skips_large_files_and_marks_no_partitions_changed(spark, table):
    (large_file,) = table.write(spark.range(50_000), "append").read().inputFiles()
    for _ in range(3):
        table.write(spark.range(5), "append")
    compact(table, target_bytes=100_000)
    files = table.read().inputFiles()
    assert len(files) == 2 and large_file in files
    assert table.read().count() == 50_015
    assert table.changed_partitions(since=3) == set()


def test_compaction_merges_small_files_when_a_large_file_is_present(spark, table):
    spark.range(200_000, numPartitions=1).write.parquet(table.path)
    spark.range(8, numPartitions=8).write.parquet(table.path, "append")
    compact(table, target_bytes=100_000)
    assert (len(list_data_folders(table)), read_by_path(table).count()) == (2, 200_008)


def test_compaction_is_noop_on_empty_table(fragmented):
    assert compact(fragmented.drop_partitions(fragmented.partitions)) == set()


def test_failed_compaction_does_not_lose_or_duplicate_rows(fragmented, monkeypatch):
    monkeypatch.setattr(
        "strata.upkeep.compaction.fixed_files",
        lambda _: lambda df, _: inject_task_failure(df),
    )
    with pytest.raises(PySparkException):
        compact(fragmented)
    assert values(fragmented.refresh().read(), "id") == list(range(6000))


def test_retention_drops_only_expired_partitions(spark, table):
    tier_by_age = {
        -1: "standard",
        29: "standard",
        30: "infrequent",
        90: "archive",
        364: "archive",
    }
    records = [(age, TODAY - timedelta(age)) for age in [*tier_by_age, 365]]
    table.write(
        create_local_dataframe(spark, records, "age int, dt_ingestao date"),
        "append",
        LOAD_DATE_COLUMNS,
    )
    original_files = set(table.read().inputFiles())

    expected_retained = [(age, tier, 1, 1) for age, tier in tier_by_age.items()]
    assert rows(apply_retention(table, TODAY).drop(*LOAD_DATE_COLUMNS)) == [
        *expected_retained,
        (365, "expired", 1, 0),
    ]
    assert (
        rows(apply_retention(table, TODAY).drop(*LOAD_DATE_COLUMNS))
        == expected_retained
    )
    assert set(table.read().inputFiles()) < original_files
    assert list_data_folders(table) == sorted(
        f"dt_ingestao={load_date}" for _, load_date in records[:-1]
    )
    assert values(read_by_path(table), "age") == list(tier_by_age)

    (expired_folder,) = list_expired_folders(table)
    assert values(spark.read.parquet(expired_folder), "age") == [365]
    assert list_expired_folders(table, keep_versions=2) == []


def test_retention_rejects_table_not_partitioned_by_load_date(fragmented):
    with pytest.raises(SchemaMismatchError):
        apply_retention(fragmented, TODAY)


def test_each_layer_returns_same_revenue_with_fewer_bytes_scanned(
    spark, table, sample_data
):
    bronze = BronzeRows.from_dataset(spark, sample_data)
    silver_df = write_silver(bronze, Table.scratch(spark)).read()
    gold_df = write_gold(silver_df, table).read()
    costs = compare_revenue_scan_costs(
        bronze.sales, silver_df, gold_df, 2026, 6
    ).collect()
    _, full_scan, pruned_scan, gold_scan = costs
    assert len({row.receita for row in costs}) == 1
    assert full_scan.n_bytes > pruned_scan.n_bytes > gold_scan.n_bytes
    assert full_scan.n_files > pruned_scan.n_files == gold_scan.n_files == 1


def test_scan_limit_respects_partition_pruning_and_includes_subqueries(fragmented):
    full_df = fragmented.read()
    pruned_df = full_df.filter("part = 0")
    max_bytes = scan_size(pruned_df).bytes
    assert enforce_scan_limit(pruned_df, max_bytes) is pruned_df
    for over_limit_df in (
        full_df,
        pruned_df.filter(col("id") < full_df.agg(F.max("id")).scalar()),
    ):
        with pytest.raises(ScanTooLargeError):
            enforce_scan_limit(over_limit_df, max_bytes)
