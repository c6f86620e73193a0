"""Union, upsert and diff table snapshots. Keys, where given, must be unique on each side."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from strata.functions.columns import concat_matching_names
from strata.plans.size import estimated_bytes, fits_broadcast

# Minimum table-to-filter size ratio for a broadcast prefilter to be worthwhile.
_PREFILTER_MIN_RATIO = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's key in ``dfs``."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _join_before_after(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    row = struct(*[name for name in before.columns if name not in keys])
    old = before.select(*keys, row.alias("before"))
    new = after.select(*keys, row.alias("after"))
    return old.join(new, list(keys), "full")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with matched rows fully replaced and unmatched updates inserted."""
    # Avoid an anti-join plus union: Spark 4.1 assumes that union is already partitioned by the
    # keys, so a downstream join on them fails intermittently under adaptive query execution.
    merged = _join_before_after(target, updates, keys).withColumn(
        "after", coalesce("after", "before")
    )
    return merged.select(*keys, "after.*").select(*target.columns)


def missing_from(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct ``source`` rows not in ``target``, using null-safe equality on all columns.

    A single aggregation over both inputs deduplicates rows before the shuffle. A small ``source``
    is broadcast to prefilter ``target``, so the full table is scanned but not shuffled.
    """
    existing = target.select(*source.columns)
    if fits_broadcast(source) and estimated_bytes(
        existing
    ) > _PREFILTER_MIN_RATIO * estimated_bytes(source):
        row_struct = struct(*source.columns).alias("_content")
        broadcast_source = broadcast(source.select(row_struct))
        existing = (
            existing.select(row_struct)
            .join(broadcast_source, "_content", "left_semi")
            .select("_content.*")
        )
    combined = union_labelled({0: source, 1: existing}, "_stored")
    distinct_rows = combined.groupBy(*source.columns).agg(
        F.max("_stored").alias("_stored")
    )
    return distinct_rows.filter(col("_stored") == 0).drop("_stored")


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per key in either input, with non-key columns in ``before``/``after`` structs.

    ``change_type`` is added, removed, changed or same, and ``changed_columns`` lists the columns
    that differ in a changed row. Comparisons are null-safe, and an all-null row counts as present.
    """
    value_cols = [name for name in before.columns if name not in keys]
    old, new = col("before"), col("after")
    changed_cols = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_cols}
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return _join_before_after(before, after, keys).withColumns(
        {
            "change_type": change_type.otherwise("same"),
            "changed_columns": when(old != new, changed_cols),
        }
    )
