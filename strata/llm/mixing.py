"""Mix sources by target weight, filling each source's word budget as a subset-sum problem."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from strata.llm.rows import pack_rows, row_key
from strata.operators.joins import lookup_join
from strata.operators.sequences import with_window_columns, with_global_row_number
from strata.session import create_local_dataframe
from strata.storage.scratch import materialize, workspace
from strata.workers import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The knapsack solver fills roughly this many words of a budget; the rest is allocated pro rata.
_KNAPSACK_WORDS = 1 << 16

Weights = DataFrame | Mapping[str | None, float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The total budget is ``share`` times the corpus word count, split across sources by ``weights``
    (a mapping, or a DataFrame of ``source`` and ``weight``). Each source is capped at
    ``max_copies`` times its size, and any shortfall is redistributed to the others by weight. A
    source is repeated in full as many times as fits its target, and the remainder is sampled using
    ``seed``.

    For each row, returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, the words ``taken``, its ``source`` and its number of ``copies``.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Null and empty texts are never selected. Duplicate
    rows count separately, so only some may be sampled; the overall result is deterministic.

    Texts are never truncated, and other columns are only used to distinguish rows. Empty input
    gives an empty plan.
    """
    plan = _build_plan(docs, weights, share, max_copies, seed)
    selected_words = (col("size") * col("copies")).alias("taken")
    source = col("source")[0].alias("source")
    return plan.select(
        "doc_id", "size", "source_size", "target", selected_words, source, "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as often as ``plan_mix`` specifies."""
    plan = _build_plan(docs, weights, share, max_copies, seed).filter("copies > 0")
    copy_counts = plan.groupBy("key").agg(F.sum("copies").alias("copies"))
    rows = pack_rows(docs).dropDuplicates(["key"]).join(copy_counts, "key")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    index = ((col("position") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", lit([float(w) for w in weights])[index].alias("weight")
    )


def _null_safe_source() -> Column:
    """Wrap ``source`` in an array to make it a null-safe join and grouping key."""
    return array("source").alias("source")


def _build_plan(
    docs: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "the share must not be negative, and max_copies must be at least 1"
        )
    spark = docs.sparkSession
    if not isinstance(weights, DataFrame):
        weights = create_local_dataframe(
            spark, weights.items(), "source string, weight double"
        )
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select(row_key(docs), "doc_id", _null_safe_source(), size)
    )

    with workspace(spark) as scratch:
        size_counts = scratch.materialize(doc_sizes.groupBy("source", "size").count())
        sources = scratch.materialize(_join_source_weights(size_counts, weights))
        targets = sources.withColumn(
            "target", _compute_target_words(sources, share, max_copies)
        )
        quotas = materialize(_compute_quotas(size_counts.join(targets, "source"), seed))

    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "key"))
    ranked = with_window_columns(
        hashed, ["source", "size"], ["draw"], running={"rank": lit(1)}
    )
    copies = col("passes") + (col("rank") <= col("quota")).cast("bigint")
    return lookup_join(
        ranked, quotas, ["source", "size"], skew_from=doc_sizes
    ).withColumn("copies", when(col("size") > 0, copies).otherwise(0))


def _join_source_weights(size_counts: DataFrame, weights: DataFrame) -> DataFrame:
    source_size = F.sum(col("size") * col("count")).alias("source_size")
    source_weights = weights.groupBy(_null_safe_source()).agg(
        F.sum("weight").alias("weight")
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = size_counts.groupBy("source").agg(source_size)
    return sources.join(source_weights, "source", "left").withColumn("weight", weight)


def _compute_target_words(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Allocate the word budget by weight using water-filling, capping each source at its limit."""
    limit = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (updated := (share * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return least(col("weight") * words_per_weight, limit.cast("double"))
        words_per_weight = updated


def _compute_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``passes`` and the ``quota`` of extra documents for each source and size.

    Task input stays small: there is one row per distinct document size, and a source with n words
    has at most sqrt(2n) + 1 distinct sizes.
    """

    def plan_source(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        source_size = source["source_size"][0].as_py()
        target = source["target"][0].as_py()
        passes, remainder = divmod(round(target), max(source_size, 1))
        quota = fit_budget(
            source["size"].to_numpy(), source["count"].to_numpy(), remainder, seed
        )
        planned = source.append_column("passes", pa.repeat(passes, len(source)))
        return planned.append_column("quota", pa.array(quota))

    ship_package(size_counts.sparkSession)
    null_bigint = lit(None).cast("bigint")
    schema = size_counts.withColumns(
        {"passes": null_bigint, "quota": null_bigint}
    ).schema
    return (
        size_counts.groupBy("source")
        .applyInArrow(plan_source, schema)
        .drop("count", "weight")
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size, up to ``counts``, to select to fill ``budget``.

    ``sizes`` must be ascending. Most of a large budget is allocated proportionally across sizes,
    which preserves their distribution and bounds the knapsack table used for the remainder.
    """
    selected = np.zeros(len(sizes), np.int64)
    pro_rata_budget = budget - _KNAPSACK_WORDS - int(sizes.max(initial=0))
    total = int(sizes @ counts)
    running_total = 0
    selected_words = 0
    for i in np.flatnonzero(sizes)[::-1] if pro_rata_budget > 0 else ():
        size, count = int(sizes[i]), int(counts[i])
        running_total += size * count
        selected[i] = min(
            count, (running_total * pro_rata_budget // total - selected_words) // size
        )
        selected_words += size * int(selected[i])
    return selected + _solve_knapsack(
        sizes, counts - selected, budget - selected_words, seed
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose total size is closest to ``budget``, preferring the smaller on ties.

    Uses binary splitting: documents of each size are grouped into items of 1, 2, 4 and so on, which
    can be combined to form any count.
    """
    capacity = budget + min(budget, int(sizes.max(initial=0)))
    items = []
    for size_index in np.flatnonzero(sizes):
        remaining = min(counts[size_index], capacity // sizes[size_index])
        n_docs = 1
        while remaining > 0:
            items.append((size_index, min(n_docs, remaining)))
            remaining, n_docs = remaining - n_docs, 2 * n_docs

    reachable = np.zeros(capacity + 1, bool)
    reachable[0] = True
    last_item = np.zeros(capacity + 1, np.int32)
    for item_index in np.random.default_rng(abs(seed)).permutation(len(items)):
        if reachable[budget]:
            break
        size_index, n_docs = items[item_index]
        n_words = sizes[size_index] * n_docs
        new_totals = (
            np.flatnonzero(reachable[:-n_words] > reachable[n_words:]) + n_words
        )
        reachable[new_totals], last_item[new_totals] = True, item_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros(len(sizes), np.int64)
    while total:
        size_index, n_docs = items[last_item[total]]
        selected[size_index] += n_docs
        total -= sizes[size_index] * n_docs
    return selected
