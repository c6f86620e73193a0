"""Copy-on-write upserts, updates and deletes that rewrite only the files with changed rows.

Each operation is first planned as an ``Edit``, reading only the columns needed to find the
affected files. Several edits can then be applied in one pass over those files, without shuffling
their unaffected rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_if, lit, struct, when

from strata.functions.columns import any_of
from strata.operators.changes import union_by_name
from strata.operators.joins import (
    lookup_join,
    prefilter_unless_broadcastable,
    bloom_prefilter,
)
from strata.plans.metrics import MetricsObserver
from strata.plans.size import broadcast_if_small, fits_broadcast, limit_task_size
from strata.session import run_concurrently
from strata.storage.layout import Layout, Partition, as_given, balanced, is_fragmented
from strata.storage.scratch import Workspace, workspace
from strata.storage.table import Table, parse_partition_path

_FILE_PATH_COLUMN = "_metadata.file_path"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Edit:
    """A planned change: ``apply`` modifies the rows in ``files`` that match ``side`` on ``column``.

    ``added`` holds the rows to insert. They are not shuffled if ``layout`` is ``as_given``.
    """

    files: set[str]
    side: DataFrame
    column: str
    apply: Transform
    added: DataFrame | None = None
    layout: Layout = balanced


def plan_upsert(
    table: Table,
    work: Workspace,
    updates: DataFrame,
    key: str,
    order: Sequence[str] = (),
    admit: Transform | None = None,
    layout: Layout = balanced,
) -> Edit:
    """Plan an upsert of whole rows. ``key`` must be unique in both the table and ``updates``.

    With ``order``, an update applies only if it is greater than the existing row in those columns,
    so batches can be replayed or arrive out of order. An update dropped by the ``admit`` filter
    still removes the existing row. Use the ``as_given`` layout for already partitioned updates.
    """
    target_df = table.read()
    # Keys tend to increase over time, so a range filter lets Parquet skip most of the table using
    # min/max statistics. Negative outlier keys get a separate range.
    is_negative = col(key).cast("string").startswith("-")
    keys_by_sign = [
        when(is_negative == negative, col(key)) for negative in (False, True)
    ]
    key_ranges = array(
        *[array(F.min(key_col), F.max(key_col)) for key_col in keys_by_sign]
    )
    source_metrics = MetricsObserver(
        updates.select(*target_df.columns), ranges=key_ranges
    )
    added_df = work.materialize(source_metrics.frame)

    in_range = any_of(
        col(key).between(*bounds) for bounds in source_metrics.get("ranges", [])
    )
    target_keys = target_df.select(
        key, struct(*order, key).alias("_old"), _FILE_PATH_COLUMN
    ).filter(in_range)
    source_keys = added_df.select(key, struct(*order, key).alias("_new"))
    matched_df = prefilter_unless_broadcastable(target_keys, source_keys, key).join(
        broadcast_if_small(source_keys), key
    )
    should_replace = col("_new") > col("_old") if order else lit(True)
    match_metrics = MetricsObserver(
        matched_df.select(key, should_replace.alias("_wins"), "file_path"),
        hit=collect_set(when(col("_wins"), col("file_path"))),
        outdated=count_if(~col("_wins")),
    )
    resolved_df = work.materialize(match_metrics.frame.drop("file_path"))
    replaced_keys, stale_keys = (
        resolved_df.filter(c).select(key) for c in ("_wins", "NOT _wins")
    )

    def exclude_keys(keys: DataFrame, df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(keys), key, "left_anti")

    if (
        match_metrics.get("outdated")
        and layout is as_given
        and not fits_broadcast(stale_keys)
    ):
        false_positives_df = exclude_keys(
            stale_keys, bloom_prefilter(added_df, stale_keys, key, fine=True)
        )
        unmatched_df = bloom_prefilter(
            added_df, stale_keys, key, how="left_anti", fine=True
        )
        added_df = unmatched_df.unionByName(
            balanced(false_positives_df, table.partition_by)
        )
    elif match_metrics.get("outdated"):
        added_df = exclude_keys(stale_keys, added_df)
    if admit:
        added_df, layout = admit(added_df), balanced
    is_filtered = admit or match_metrics.get("outdated")
    no_rows_added = added_df.isEmpty() if is_filtered else not source_metrics.get()
    files = set(map(table.root.relative, match_metrics.get("hit", [])))
    added_df = None if no_rows_added else added_df
    return Edit(
        files,
        replaced_keys,
        key,
        partial(exclude_keys, replaced_keys),
        added_df,
        layout,
    )


def plan_update(table: Table, work: Workspace, values: DataFrame, column: str) -> Edit:
    """Plan an update that copies the other columns of ``values`` to rows matching on ``column``."""
    update_columns = [name for name in values.columns if name != column]
    lookup_df = work.materialize(
        values.select(column, struct(*update_columns).alias("_new"))
    )
    target_df = table.read().select(
        column, struct(*update_columns).alias("_old"), _FILE_PATH_COLUMN
    )
    new_values = col("_new")
    candidates_df = prefilter_unless_broadcastable(target_df, lookup_df, column)
    changed_df = lookup_join(candidates_df, lookup_df, column, "inner").filter(
        new_values != col("_old")
    )

    def apply_update(df: DataFrame) -> DataFrame:
        assignments = {
            name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
            for name in update_columns
        }
        return (
            lookup_join(df, lookup_df, column, skew_from=candidates_df)
            .withColumns(assignments)
            .drop("_new")
        )

    return Edit(_collect_file_paths(table, changed_df), lookup_df, column, apply_update)


def plan_delete(table: Table, requests: DataFrame, column: str) -> Edit:
    """Plan a delete of the rows that match any request on ``column``. Nulls never match."""
    delete_keys = requests.select(column).dropna().distinct()
    candidates_df = prefilter_unless_broadcastable(
        table.read().select(column, _FILE_PATH_COLUMN), delete_keys, column
    )

    def apply_delete(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, delete_keys, column, "left_anti", skew_from=candidates_df
        )

    return Edit(
        _collect_file_paths(
            table, lookup_join(candidates_df, delete_keys, column, "left_semi")
        ),
        delete_keys,
        column,
        apply_delete,
    )


def _collect_file_paths(table: Table, df: DataFrame) -> set[str]:
    return {
        table.root.relative(uri)
        for (uri,) in df.select("file_path").distinct().collect()
    }


def apply_edits(
    table: Table, edits: Sequence[Edit], progress: Mapping[str, Any] | None = None
) -> set[Partition]:
    """Rewrite the files affected by the edits and return the partitions whose rows changed.

    Existing rows are normally copied without a shuffle. An edit that is too large to broadcast
    shuffles only its candidate matches, which are written to separate files with the added rows.
    """
    files = sorted({file for edit in edits for file in edit.files})
    insert_edits = [edit for edit in edits if edit.added is not None]
    if not files and not insert_edits:
        table.note_progress(progress or {})
        return set()

    target_df = table.read_files(files)
    partition_by = table.partition_by
    unshuffled_df, shuffled_dfs = target_df, []
    for edit in (edit for edit in edits if edit.files):
        if fits_broadcast(edit.side):
            unshuffled_df, shuffled_dfs = edit.apply(unshuffled_df), [
                edit.apply(df) for df in shuffled_dfs
            ]
        else:
            candidates_df = union_by_name(
                [
                    *shuffled_dfs,
                    bloom_prefilter(unshuffled_df, edit.side, edit.column, fine=True),
                ]
            )
            unshuffled_df = bloom_prefilter(
                unshuffled_df, edit.side, edit.column, how="left_anti", fine=True
            )
            shuffled_dfs = [edit.apply(candidates_df)]

    rebalance_dfs = [
        *shuffled_dfs,
        *(edit.added for edit in insert_edits if edit.layout is not as_given),
    ]
    unshuffled_df = union_by_name(
        [
            unshuffled_df,
            *(edit.added for edit in insert_edits if edit.layout is as_given),
        ]
    )
    if is_fragmented(
        target_df, len({parse_partition_path(file, partition_by) for file in files})
    ):
        output_df = balanced(
            union_by_name([unshuffled_df, *rebalance_dfs]), partition_by
        )
    elif rebalance_dfs:
        output_df = unshuffled_df.unionByName(
            balanced(union_by_name(rebalance_dfs), partition_by)
        )
    else:
        output_df = unshuffled_df
    # Limit task size because the writer sorts all rows of a task by partition.
    with limit_task_size(table.spark):
        table.replace_files(
            "merge", files, output_df.select(*target_df.columns), as_given, progress
        )
    return set(map(tuple, table.last_write.partitions))


def merge(
    table: Table,
    updates: DataFrame,
    key: str,
    *,
    order: Sequence[str] = (),
    admit: Transform | None = None,
    progress: Mapping[str, Any] | None = None,
) -> set[Partition]:
    """Upsert in a single commit and return the partitions where rows were added or removed."""
    with workspace(table.spark) as work:
        return apply_edits(
            table, [plan_upsert(table, work, updates, key, order, admit)], progress
        )


def delete(
    table: Table,
    requests: DataFrame,
    columns: Sequence[str],
    progress: Mapping[str, Any] | None = None,
) -> set[Partition]:
    """Delete the rows that match a request on any of ``columns`` and return their partitions."""
    planners = [partial(plan_delete, table, requests, column) for column in columns]
    return apply_edits(table, run_concurrently(table.spark, planners), progress)
