"""Tests for Parquet tables, catalog registration, merges, file layout and scratch space."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from strata.errors import MissingInput, SchemaMismatchError, WriteConflictError
from strata.plans.scans import scan_size
from strata.session import create_local_dataframe
from strata.storage.files import Location
from strata.storage.history import list_versions, read_version
from strata.storage.layout import as_given, write_parquet
from strata.storage.merge import apply_edits, delete, merge, plan_update, plan_upsert
from strata.storage.scratch import CHECKPOINT_DIR_KEY, materialize, workspace
from strata.storage.table import Table
from strata.upkeep.compaction import compact
from strata.upkeep.consistency import CatalogMismatchError, read_verified_by_path
from tests.builders import inject_task_failure
from tests.compare import (
    assert_dataframes_equal,
    read_by_path,
    list_data_folders,
    rows,
    values,
)

INITIAL_ROWS = [(1, 10, "a"), (2, 20, "a"), (3, 30, "b"), (4, 40, None)]


@pytest.fixture
def frame(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "key int, value int, part string"
    )


@pytest.fixture
def filled(table, frame):
    return table.write(frame(*INITIAL_ROWS), "replace", ["part"])


def list_partition_files(table, partition_value):
    return table.read(partitions=[(partition_value,)]).inputFiles()


def test_path_contains_only_latest_version_and_older_versions_remain_readable(
    spark, filled, frame
):
    filled.write(frame(INITIAL_ROWS[0]), "append").write(frame((9, 90, "c")), "replace")
    reopened = Table(spark, filled.path)
    assert rows(read_by_path(reopened)) == rows(reopened.read()) == [(9, 90, "c")]
    assert list_data_folders(reopened) == ["part=c"]
    assert rows(read_version(reopened, 0)) == INITIAL_ROWS
    assert rows(read_version(reopened, 1)) == [INITIAL_ROWS[0], *INITIAL_ROWS]
    history = list_versions(reopened).sort("committed_at").collect()
    assert [row.operation for row in history] == ["replace", "append", "replace"]


def test_reading_missing_version_or_table_raises(spark, filled, tmp_path):
    with pytest.raises(MissingInput, match="no version 1"):
        read_version(filled, 1)
    with pytest.raises(MissingInput, match="no table"):
        Table(spark, f"{tmp_path}/other").read()


def test_replace_partitions_drops_emptied_and_preserves_untouched_partitions(
    filled, frame
):
    untouched_files = list_partition_files(filled, "b")
    filled.write(frame((5, 50, "a")), "replace_partitions", partitions=[(None,)])
    assert rows(read_by_path(filled)) == [(3, 30, "b"), (5, 50, "a")]
    assert list_data_folders(filled) == ["part=a", "part=b"]
    assert list_partition_files(filled, "b") == untouched_files
    assert filled.changed_partitions(since=0) == {("a",), (None,)}


@pytest.mark.parametrize("mode", ["append", "replace", "replace_partitions"])
def test_failed_write_leaves_table_unchanged(filled, frame, mode):
    with pytest.raises(PySparkException):
        filled.write(
            inject_task_failure(frame((5, 50, "a"))), mode, progress={"step": 1}
        )
    assert rows(filled.refresh().read()) == INITIAL_ROWS
    assert filled.progress == {}


@pytest.mark.parametrize("renames", [0, 2, 4])
def test_reopening_table_completes_write_interrupted_during_renames(
    spark, filled, frame, monkeypatch, renames
):
    original_move = Location.ensure_moved_to
    call_counter = count()

    def move_or_fail(source, target):
        if next(call_counter) >= renames:
            raise OSError("the process died")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(Location, "ensure_moved_to", move_or_fail)
        filled.write(frame((5, 50, "a"), (6, 60, "c")), "replace", progress={"step": 1})
    reopened = Table(spark, filled.path)
    assert (values(read_by_path(reopened), "key"), reopened.progress) == (
        [5, 6],
        {"step": 1},
    )
    assert rows(read_version(reopened, 0)) == INITIAL_ROWS


def test_externally_written_parquet_supports_append_and_merge(table, frame):
    write_parquet(frame(*INITIAL_ROWS), table.path, ["part"])
    merge(table.write(frame((5, 50, "a")), "append"), frame((3, 31, "a")), "key")
    assert values(read_by_path(table), "value") == [10, 20, 31, 40, 50]


def test_stale_writer_raises_write_conflict(spark, filled, frame):
    Table(spark, filled.path).write(frame((5, 50, "a")), "append")
    with pytest.raises(WriteConflictError):
        filled.write(frame((6, 60, "a")), "append")
    assert values(filled.refresh().read(), "key") == [1, 2, 3, 4, 5]


def test_append_evolves_schema_but_rejects_type_and_partitioning_changes(filled, frame):
    batch = frame((5, 50, "a"))
    filled.write(batch.withColumnRenamed("value", "extra"), "append")
    assert rows(filled.read().filter("key > 3")) == [
        (4, 40, None, None),
        (5, None, "a", 50),
    ]
    with pytest.raises(SchemaMismatchError, match="stored as int"):
        filled.write(batch.withColumn("value", lit("text")), "append")
    with pytest.raises(SchemaMismatchError, match="partitioned by"):
        filled.write(batch, "append", ["key"])


def test_special_characters_in_paths_and_partition_values_round_trip(
    spark, tmp_path, frame, prefix
):
    records = [
        (n, n, part)
        for n, part in enumerate(["a/b=c", "100%", "it's *", "[é] +", None])
    ]
    table = Table(spark, f"{tmp_path}/my [1] table", f"{prefix}_silver.odd")
    table.write(frame(*records), "replace", ["part"])
    assert rows(table.read()) == rows(spark.table(table.name)) == records
    assert table.partitions == {(part,) for *_, part in records}
    assert compact(table.write(frame(*records), "append")) == table.partitions
    assert rows(spark.table(table.name)) == rows(frame(*records * 2))


def test_catalog_stays_in_sync_after_path_based_writes(spark, table, frame, prefix):
    name = f"{prefix}_silver.things"
    Table(spark, table.path, name).write(frame(*INITIAL_ROWS), "replace", ["part"])
    operations = [
        lambda target: target.write(frame(*INITIAL_ROWS), "replace"),
        lambda target: merge(target, frame((3, 31, "c"), (5, 50, "a")), "key"),
        lambda target: delete(target, frame(INITIAL_ROWS[3]), ["key"]),
        compact,
        lambda target: target.write(
            frame((6, 60, "a")).withColumn("new", lit(1)), "replace"
        ),
    ]
    for operation in operations:
        operation(table.refresh())
        assert_dataframes_equal(spark.table(name), spark.read.parquet(table.path))
        assert spark.sql(f"SHOW PARTITIONS {name}").count() == len(
            set(list_data_folders(table))
        )
        read_verified_by_path(table)
    assert scan_size(spark.table(name).filter("part = 'a'")).files == 1
    assert spark.sql(f"SHOW TABLES IN {prefix}_silver").count() == 1

    write_parquet(frame((7, 70, "z")), table.path, ["part"], append=True)
    with pytest.raises(CatalogMismatchError):
        read_verified_by_path(table)


def test_write_rejects_catalog_name_used_by_another_table(spark, table, frame, prefix):
    name = f"{prefix}_silver.things"
    frame(*INITIAL_ROWS).write.saveAsTable(name)
    with pytest.raises(WriteConflictError, match="another table"):
        Table(spark, table.path, name).write(frame(), "replace")
    assert rows(spark.table(name)) == INITIAL_ROWS
    assert not table.refresh().exists


def test_max_rows_per_file_is_enforced_without_excess_small_files(spark, tmp_path):
    df = spark.range(10_000, numPartitions=16).withColumn("part", col("id") < 9_700)
    write_parquet(df, f"{tmp_path}/out", ["part"], max_rows_per_file=1000)
    for part, total_rows, min_files in (("true", 9_700, 10), ("false", 300, 1)):
        files = [
            pq.read_metadata(f) for f in tmp_path.glob(f"out/part={part}/*.parquet")
        ]
        assert min_files <= len(files) <= 2 * min_files
        assert sum(file.num_rows for file in files) == total_rows
        assert all(0 < file.num_rows <= 1000 for file in files)
        assert {file.row_group(0).column(0).compression for file in files} == {"SNAPPY"}


def test_merge_moves_rows_and_drops_emptied_partitions(filled, frame, either_join):
    untouched_files = list_partition_files(filled, "a")
    updates = frame((3, None, "c"), (4, 41, "c"), (5, 50, "c"))
    assert merge(filled, updates, "key") == {("b",), ("c",), (None,)}
    merge(filled, updates, "key")
    assert rows(filled.read()) == [*INITIAL_ROWS[:2], *rows(updates)]
    assert filled.partitions == {("a",), ("c",)}
    assert list_partition_files(filled, "a") == untouched_files


def test_ordered_merge_ignores_stale_and_identical_rows(filled, frame, either_join):
    updates = frame((1, 9, "c"), (2, None, "c"), (3, 31, "b"), INITIAL_ROWS[3])
    assert merge(filled, updates, "key", order=["value"]) == {("b",)}
    assert merge(filled, updates, "key", order=["value"]) == set()
    assert merge(filled, frame(), "key") == set()
    assert values(filled.read(), "value") == [10, 20, 31, 40]
    assert filled.number == 1


def test_unpartitioned_table_supports_merge_and_delete(table, frame):
    table.create(frame().schema)
    merge(table, frame(*INITIAL_ROWS), "key")
    merge(table, frame((1, 11, "z")), "key")
    delete(table, frame(INITIAL_ROWS[1]), ["key"])
    assert rows(table.read()) == [(1, 11, "z"), *INITIAL_ROWS[2:]]


def test_multiple_edits_are_applied_in_single_commit(spark, filled, frame, either_join):
    new_values = frame((0, None, "a"), (0, 30, "b")).select("part", "value")
    with workspace(spark) as scratch:
        update = plan_update(filled, scratch, new_values, "part")
        insert = plan_upsert(filled, scratch, frame((5, 50, "c")), "key")
        assert apply_edits(filled, [update, insert], {"step": 1}) == {("a",), ("c",)}
    assert rows(filled.read()) == [
        (1, None, "a"),
        (2, None, "a"),
        *INITIAL_ROWS[2:],
        (5, 50, "c"),
    ]
    assert (filled.number, filled.progress) == (1, {"step": 1})


def test_merge_rewrites_only_matched_files_and_compacts_small_files(
    table, frame, either_join
):
    fragmented_df = frame(*[(key, 0, "a") for key in range(100)]).repartition(20)
    files_before = set(
        table.write(fragmented_df, "replace", ["part"], layout=as_given).file_names()
    )
    merge(table, frame((0, 1, "a")), "key")
    assert len(files_before - set(table.file_names())) == 1
    merge(table, fragmented_df, "key")
    assert (len(list_partition_files(table, "a")), table.read().count()) == (1, 100)


def test_delete_matches_any_key_column_and_ignores_nulls(filled, frame, either_join):
    requests = frame((1, 0, None), (1, 0, None), (None, 0, "b"), (99, 0, "z"))
    assert delete(filled, requests, ["key", "part"]) == {("a",), ("b",)}
    assert delete(filled, requests, ["key", "part"]) == set()
    assert values(filled.read(), "key") == [2, 4]
    assert filled.partitions == {("a",), (None,)}


def test_scratch_files_use_checkpoint_dir_and_merge_cleans_up(spark, filled, frame):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )
    entries_before = set(checkpoint_dir.iterdir())
    merge(filled, frame((1, 11, "a")), "key")
    assert set(checkpoint_dir.iterdir()) == entries_before
