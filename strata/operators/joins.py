"""Skew-resistant dimension lookups and range joins for large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from strata.functions.columns import all_of, quoted
from strata.functions.times import EPOCH, timestamp_ntz_literal, seconds_between
from strata.plans.metrics import MetricsObserver
from strata.plans.size import fits_broadcast
from strata.session import create_local_dataframe, get_shuffle_partitions
from strata.storage.scratch import materialize

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# A key is hot when its rows exceed this fraction of an average shuffle partition.
_HOT_PARTITION_FRACTION = 0.25

# Size of the ``bloom_prefilter`` bitmap in 64-bit words, which also caps the broadcast row count.
# The larger bitmap is for wide rows, where false positives are expensive.
_SIEVE_WORDS, _FINE_SIEVE_WORDS = 1 << 17, 1 << 20

# Periods are assigned to buckets of 2**12 s (about an hour), 2**18 s (three days) and so on.
_BUCKET_BITS = (12, 18, 24, 30, 36)
_MAX_BUCKETS = 64
_END_OF_TIME = 2**39


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the dimension is small enough, otherwise a salted shuffle join.

    Detecting hot keys scans the fact's join keys. If the fact is expensive to compute, pass a
    cheaper DataFrame with a similar key distribution, such as its source table, as ``skew_from``.
    """
    if fits_broadcast(dimension):
        return fact.join(broadcast(dimension), _normalize_join_keys(on), how)
    hot_keys = find_hot_keys(fact if skew_from is None else skew_from, on)
    return salted_join(fact, dimension, on, hot_keys, how)


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    *on: str,
    how: str = "left_semi",
    fine: bool = False,
) -> DataFrame:
    """Drop most rows that have no match in ``keys_df``, without shuffling ``df``.

    The join keys are hashed into a fixed-size Bloom filter, which is broadcast. The false positive
    rate grows with the number of keys, but matching rows are always kept. With ``left_anti``, the
    dropped rows are returned instead.
    """
    # Equal numbers only produce the same hash if they have the same type.
    schema = df.schema.toNullable()
    keys = [col(name).try_cast(schema[name].dataType) for name in on]
    key_hash = xxhash64(*keys)
    word_index = pmod(
        shiftright(key_hash, 6), lit(_FINE_SIEVE_WORDS if fine else _SIEVE_WORDS)
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, how)


def prefilter_unless_broadcastable(
    df: DataFrame, keys_df: DataFrame, *on: str
) -> DataFrame:
    """Apply ``bloom_prefilter`` unless ``keys_df`` is small enough for a broadcast join."""
    return df if fits_broadcast(keys_df) else bloom_prefilter(df, keys_df, *on)


def find_hot_keys(
    df: DataFrame,
    on: str | Sequence[str],
    sample_fraction: float = 0.01,
    tasks: int | None = None,
) -> DataFrame:
    """Return the keys (including null) that would overload a task, with salt counts in ``_salts``.

    Key frequencies sum to 1, so there are at most four hot keys per shuffle partition regardless
    of data size. They are collected here so that both sides of a join see the same set. Sampling
    only affects salting, never the join result.
    """
    counts = (
        df.select(*_normalize_join_keys(on))
        .sample(fraction=sample_fraction, seed=0)
        .groupBy(*_normalize_join_keys(on))
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    tasks = tasks or get_shuffle_partitions(df.sparkSession)
    load_factor = col("count") / total * (tasks / _HOT_PARTITION_FRACTION)
    hot_keys = counts.select(
        *_normalize_join_keys(on), ceil(load_factor).cast("int").alias("_salts")
    ).filter("_salts > 1")
    return create_local_dataframe(df.sparkSession, hot_keys.collect(), hot_keys.schema)


def row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a per-row salt in ``[0, num_salts)`` that is stable across task retries.

    The hash includes the partition ID, so duplicate rows in different partitions are spread out.
    """
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hash_cols), num_salts).cast("int")
    return when(num_salts > 1, salt).otherwise(0)


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting fact rows and replicating dimension rows for ``hot_keys``."""
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(
            f"a salted join must be one of {_SUPPORTED_JOIN_TYPES}, not {how!r}"
        )
    salted_fact, replicated_dim = _salt_join_sides(
        fact, dimension, _normalize_join_keys(on), hot_keys
    )
    return salted_fact.join(
        replicated_dim, [*_normalize_join_keys(on), "_salt"], how
    ).drop("_salt")


def grouped_lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    group: Column,
    num_groups: int,
    tasks: int,
    skew_from: DataFrame,
) -> DataFrame:
    """Run a salted left join that shuffles each group into its own set of ``tasks`` partitions.

    ``group`` is taken modulo ``num_groups``. The dimension is shuffled once per group.
    """

    def repartition_by_group(df: DataFrame, group_id: Column) -> DataFrame:
        offset = pmod(
            F.hash(col(key).cast("string")) + col("_salt").cast("bigint"), tasks
        )
        partition_id = pmod(coalesce(group_id, lit(0)), num_groups) * tasks + offset
        return df.withColumn("_task", partition_id.cast("int")).repartitionById(
            num_groups * tasks, "_task"
        )

    salted_fact, replicated_dim = _salt_join_sides(
        fact, dimension, [key], find_hot_keys(skew_from, key, tasks=tasks)
    )
    replicated_dim = replicated_dim.withColumn(
        "_group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    join_keys = ["_task", key, "_salt"]
    joined = repartition_by_group(salted_fact, group).join(
        repartition_by_group(replicated_dim, col("_group")).drop("_group"),
        join_keys,
        "left",
    )
    return joined.drop("_task", "_salt")


def _salt_join_sides(
    fact: DataFrame, dimension: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    salt_counts = hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    is_hot = all_of(col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(salt_counts), is_hot, "left")
        return joined.withColumn("_salt", salt).drop(*salt_counts.columns)

    num_salts = coalesce("_salts", lit(1))
    salted_fact = add_salt(fact, row_salt(fact, num_salts))
    replicated_dim = add_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return salted_fact, replicated_dim


def range_join(
    events: DataFrame, periods: DataFrame, at: str, start: str, end: str
) -> DataFrame:
    """Join events to periods on ``start <= at < end``, treating a null end as unbounded.

    Without an equality key, Spark would compare every event with every period. To get an equi-join,
    each period is exploded into the time buckets it covers, at the finest width that needs only a
    few dozen buckets. Each event then probes one bucket per width in use.
    """

    def to_bucket(seconds: Column) -> Column:
        return call_function("shiftright", seconds, col("_bits"))

    def to_epoch_seconds(name: str) -> Column:
        return least(
            seconds_between(timestamp_ntz_literal(EPOCH), col(name)), lit(_END_OF_TIME)
        )

    duration = to_epoch_seconds(end) - to_epoch_seconds(start)
    widths = [
        when(duration <= _MAX_BUCKETS << bits, bits) for bits in _BUCKET_BITS[:-1]
    ]
    valid_periods = periods.filter(
        col(start).isNotNull() & (col(end).isNull() | (col(end) > col(start)))
    ).withColumn("_bits", coalesce(*widths, lit(_BUCKET_BITS[-1])))
    buckets = explode(
        sequence(to_bucket(to_epoch_seconds(start)), to_bucket(to_epoch_seconds(end)))
    )
    observer = MetricsObserver(
        valid_periods.withColumn("_bucket", buckets), in_use=collect_set("_bits")
    )
    # Spark's size estimate ignores explode, so materialize the periods to get their actual size.
    bucketed_periods = materialize(observer.frame)

    widths_in_use = observer.get("in_use", [])
    probes = (
        events.filter(col(at).isNotNull())
        .withColumn("_bits", explode(lit(sorted(widths_in_use)).cast("array<int>")))
        .withColumn("_bucket", to_bucket(to_epoch_seconds(at)))
    )
    in_range = (col(start) <= col(at)) & (col(end).isNull() | (col(at) < col(end)))
    join_keys = ["_bits", "_bucket"]
    return (
        lookup_join(probes, bucketed_periods, join_keys, "inner")
        .filter(in_range)
        .drop(*join_keys)
    )
