"""Test generic operators against their naive, non-scalable equivalents on skewed data."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc_nulls_last,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from strata.operators.changes import diff_by_key, missing_from, union_by_name, upsert
from strata.operators.components import connected_components
from strata.operators.dedup import as_of, latest_by_key
from strata.operators.joins import find_hot_keys, lookup_join, range_join, salted_join
from strata.operators.nested import relationalize
from strata.operators.projection import normalize_names, normalize_column_names
from strata.operators.ranking import top_n_per_key
from strata.operators.sampling import sample_by_key
from strata.operators.sequences import with_window_columns, with_global_row_number
from strata.session import create_local_dataframe
from strata.storage.scratch import materialize
from tests.compare import assert_dataframes_equal, plan, rows, values

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 1000)
    amount = when(col("id") % 7 != 0, pmod(xxhash64("id"), lit(100)))
    return spark.range(N_ROWS, numPartitions=4).withColumns(
        {"key": key, "amount": amount}
    )


@pytest.fixture
def dimension(spark):
    return spark.range(900).select(col("id").alias("key"), (-col("id")).alias("label"))


def max_partition_rows(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count"), default=0)


def test_latest_by_key_returns_entire_row_regardless_of_input_order(spark):
    versions = [(1, 1, 9, "z"), (1, 2, None, "y"), (1, 2, 3, None), (1, None, 9, "z")]
    versions.append((None, 1, 1, ""))
    for records in (versions, versions[::-1] * 2):
        df = create_local_dataframe(
            spark, records, "key int, loaded int, a int, b string"
        )
        assert rows(latest_by_key(df, ["key"], ["loaded"])) == [
            (None, 1, 1, ""),
            (1, 2, 3, None),
        ]


def test_hot_keys_are_reduced_before_the_shuffle(skewed):
    assert "partial_max" in plan(latest_by_key(skewed, ["key"], ["id"]))
    assert "3, Partial" in plan(top_n_per_key(skewed, ["key"], ["amount", "id"], 3))


def test_as_of_cutoff_is_inclusive(spark):
    history = create_local_dataframe(
        spark, [(1, 4), (1, 5), (1, 6), (2, 6), (3, 1)], "key int, loaded int"
    )
    assert rows(as_of(history, ["key"], ["loaded"], lit(5))) == [
        (1, 5, True),
        (3, 1, False),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, dimension, either_join, how):
    assert_dataframes_equal(
        lookup_join(skewed, dimension, "key", how), skewed.join(dimension, "key", how)
    )


def test_lookup_join_broadcasts_small_dimension(skewed, dimension):
    assert "BroadcastHashJoin" in plan(lookup_join(skewed, dimension, "key"))


def test_lookup_join_balances_partitions_for_large_dimension(
    skewed, dimension, no_broadcast, fixed_partitions
):
    keys_df = skewed.select("key")
    joined = lookup_join(keys_df, dimension, "key").filter(
        "label IS NULL OR label <= 0"
    )
    assert "SortMergeJoin" in plan(joined)
    assert values(find_hot_keys(keys_df, "key"), "key") == [None, 0]
    assert max_partition_rows(joined) < N_ROWS / 4


def test_salted_join_rejects_join_types_that_duplicate_dimension_rows(
    skewed, dimension
):
    with pytest.raises(ValueError, match="salted join"):
        salted_join(skewed, dimension, "key", find_hot_keys(skewed, "key"), "full")


def test_range_join_matches_filtered_cross_join(spark, either_join):
    rng, origin = Random(3), datetime(1969, 12, 25)
    times = [origin + timedelta(seconds=10 ** rng.uniform(-1, 10)) for _ in range(60)]
    starts = [None, datetime.min, *times]
    ends = [None, datetime.max, *times]
    periods = [(n, rng.choice(starts), rng.choice(ends)) for n in range(150)]
    periods += [
        (150, datetime.min, None),
        (151, times[0], times[0] + timedelta(microseconds=1)),
    ]
    events_df = create_local_dataframe(
        spark, [(time,) for time in [None, *times]], "at timestamp_ntz"
    )
    periods_df = create_local_dataframe(
        spark, periods, "n int, start timestamp_ntz, end timestamp_ntz"
    )
    expected = [
        (event_time, n)
        for event_time in times
        for n, start, end in periods
        if start and start <= event_time and (end is None or event_time < end)
    ]
    joined = range_join(events_df, periods_df, "at", "start", "end")
    assert rows(joined.select("at", "n")) == sorted(expected)
    assert "NestedLoop" not in plan(joined) and "Cartesian" not in plan(joined)
    assert range_join(events_df, periods_df.limit(0), "at", "start", "end").count() == 0


def test_global_row_number_matches_unpartitioned_window(skewed, fixed_partitions):
    order = [desc_nulls_last("key"), "id"]
    numbered = with_global_row_number(skewed, order)
    position = row_number().over(Window.orderBy(*order)).cast("bigint")
    assert_dataframes_equal(numbered, skewed.withColumn("position", position))
    assert max_partition_rows(numbered) < N_ROWS / 4
    assert with_global_row_number(skewed.limit(0), order).count() == 0


@pytest.mark.parametrize("n_rows", [0, 7, 200, N_ROWS])
def test_blockwise_windows_match_standard_windows(skewed, fixed_partitions, n_rows):
    def build_sliding_columns(window):
        return {
            "before": lag("id", 2).over(window),
            "after": lead("id").over(window),
            "mean": avg("amount").over(window.rowsBetween(-2, 1)),
        }

    df = skewed.filter(col("id") < n_rows)
    key_window = Window.partitionBy("key").orderBy("id")
    actual = with_window_columns(
        df,
        ["key"],
        ["id"],
        running={"total": col("amount")},
        nearby=build_sliding_columns,
        before=2,
        after=1,
    )
    expected = df.withColumns(
        {"total": F.sum("amount").over(key_window), **build_sliding_columns(key_window)}
    )
    assert_dataframes_equal(actual, expected)
    assert max_partition_rows(actual.filter("after IS NULL OR after > 0")) < N_ROWS / 4


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handles_long_chains_and_stars(spark, edges_per_task):
    nodes = Random(5).sample(range(-(10**12), 10**12), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *pairs,
        *pairs,
    ]
    labels = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    groups = labels.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(groups, "nodes") == sorted(map(sorted, [chain, star, *pairs]))


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert (
        connected_components(
            create_local_dataframe(spark, [(1, 1)], "a bigint, b bigint")
        ).count()
        == 0
    )


def test_upsert_and_diff_are_null_safe(spark):
    schema = "key int, a int, b string"
    before = create_local_dataframe(
        spark, [(1, 1, "x"), (2, None, None), (3, 3, "z")], schema
    )
    updates = create_local_dataframe(spark, [(1, None, "x"), (4, None, None)], schema)
    after = upsert(before, updates, ["key"]).filter("key != 3")
    changes = diff_by_key(before, after, ["key"])
    assert rows(changes.select("key", "change_type", "changed_columns")) == [
        (1, "changed", "a"),
        (2, "same", None),
        (3, "removed", None),
        (4, "added", None),
    ]


@pytest.mark.parametrize("n_stored", [5, N_ROWS])
def test_missing_from_uses_null_safe_equality(spark, skewed, n_stored):
    stored = skewed.filter(col("id") < n_stored).select("id", "key")
    incoming_rows = [(1, None), (2, 0), (2, None), (2, None), (-1, 0)]
    missing_df = missing_from(
        create_local_dataframe(spark, incoming_rows, stored.schema), materialize(stored)
    )
    assert rows(missing_df) == [(-1, 0), (2, None)]


def test_union_by_name_fills_missing_columns_and_keeps_duplicates(spark):
    first, second = (
        create_local_dataframe(spark, [(1, 2)], s)
        for s in ("a int, b int", "c int, a int")
    )
    assert rows(union_by_name([first, first, second])) == [
        (1, 2, None),
        (1, 2, None),
        (2, None, 1),
    ]


def test_sample_depends_on_seed_not_partitioning(skewed):
    sample_df = sample_by_key(skewed, ["id"], 0.01, seed=1)
    assert_dataframes_equal(
        sample_df, sample_by_key(skewed.repartition(7), ["id"], 0.01, seed=1)
    )
    assert rows(sample_df) != rows(sample_by_key(skewed, ["id"], 0.01, seed=2))
    with pytest.raises(ValueError, match="fraction"):
        sample_by_key(skewed, ["id"], 5, seed=1)


def test_name_normalization_preserves_all_columns(spark):
    names = normalize_names([" ID Venda ", "id_venda", "", "Batch ID"])
    assert names == ["id_venda", "id_venda_2", "column_3", "batch_id"]
    assert normalize_column_names(spark.range(1).toDF("Valor Unit")).columns == [
        "valor_unit"
    ]


def test_relationalize_splits_nested_arrays_into_child_tables(spark):
    orders = spark.sql(
        """SELECT 1 AS id, named_struct('to', named_struct('city', 'X')) AS ship,
                  array(named_struct('sku', 7, 'tags', array('a', NULL)),
                        named_struct('sku', 8, 'tags', array())) AS items"""
    )
    tables = relationalize(orders, ["id"], "orders")
    assert tables["orders"].columns == ["id", "ship_to_city"]
    assert {name: rows(df) for name, df in tables.items()} == {
        "orders": [(1, "X")],
        "orders_items": [(1, 0, 7), (1, 1, 8)],
        "orders_items_tags": [(1, 0, 0, "a"), (1, 0, 1, None)],
    }
