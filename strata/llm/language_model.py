"""Score texts with a neural language model trained on the full corpus.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. The network
predicts a bounded set of symbols: the most frequent words, plus suffix classes for all other words.
Within a class, each word is weighted by its corpus count plus one, and a weight of one is reserved
for all out-of-vocabulary words, so token probabilities sum to 1 in any context.

Word counts grow with the corpus, so they stay in Spark. Only the most frequent words are broadcast;
the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    xxhash64,
)

from strata.llm.batches import Columns, map_batches, map_texts, iter_text_slices
from strata.llm.bilinear import Bilinear
from strata.llm.texts import Pieces, Texts, sizes_to_offsets, sum_segments
from strata.llm.vocabulary import get_top_words, count_words
from strata.operators.joins import lookup_join
from strata.storage.scratch import materialize

_EDGE, _OTHER, _FIRST_NAMED = range(3)
_SUFFIX_LENGTH = 3
_MAX_BROADCAST_WORD_LENGTH = 64

# Documents are hashed by text into 16 buckets, which these bounds split into three training stages.
_STAGE_BOUNDS = (0, 1, 4, 16)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` with their ``counts`` and ``symbols``, plus suffix classes.

    Symbol 0 marks a text boundary and symbol 1 is the fallback class for unlisted suffixes. Next
    come the suffix classes in ``endings``, then the words with a dedicated symbol. ``shares`` holds
    the total smoothed count of each symbol.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    endings: pa.Array
    shares: np.ndarray

    def read(self, texts: Texts) -> tuple[Pieces, np.ndarray, np.ndarray]:
        """Return the words, their lexicon indices (-1 if absent) and a symbol trigram per token."""
        words = _words(texts)
        word_ids = pc.index_in(words.arrow(), self.words).fill_null(-1).to_numpy()
        symbols = np.r_[self.symbols, _OTHER][word_ids]
        symbols[word_ids < 0] = _classes(
            words.arrow().filter(word_ids < 0), self.endings
        )

        trigrams = np.full((len(words) + len(texts), 3), _EDGE, np.int32)
        trigrams[:, 2] = np.insert(symbols, words.bounds[1:], _EDGE)
        trigrams[1:, 1] = trigrams[:-1, 2]
        trigrams[1:, 0] = np.where(trigrams[1:, 1] == _EDGE, _EDGE, trigrams[:-1, 1])
        return words, word_ids, trigrams


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is a materialized table of each ``word`` and its ``count``."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    network: Bilinear


def train_language_model(
    docs: DataFrame,
    own_words: int = 512,
    ending_classes: int = 510,
    dimensions: int = 15,
    broadcast_words: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count all words and train the network for one epoch.

    Each task trains a replica of the network on its partition, and the replicas are averaged. This
    runs twice on small fractions of the corpus to align the replicas, then once on the remainder.
    Unlike the counts, the network therefore depends slightly on the input partitioning.

    A null or empty text contributes only an end-of-text token, duplicate rows count separately, and
    frequency ties are broken by code point. Empty input gives a model with no known words.
    """
    counts = materialize(count_words(docs, _words))
    n_texts = docs.count()
    n_words, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    lexicon = _build_lexicon(
        counts, own_words, ending_classes, max(broadcast_words, own_words)
    )
    lexicon.shares[_OTHER] = n_words + n_distinct - lexicon.shares.sum()
    lexicon.shares[_EDGE] = n_texts
    lexicon.shares[: _FIRST_NAMED + len(lexicon.endings)] += 1

    network = Bilinear.untrained(lexicon.shares, dimensions, seed)
    bucket = pmod(xxhash64("text"), lit(_STAGE_BOUNDS[-1]))
    for low, high in pairwise(_STAGE_BOUNDS):
        stage_docs = docs.select("text").filter(bucket.between(low, high - 1))
        network = _train_stage(stage_docs, lexicon, network, [seed, low])
    n_eos = min(n_texts, 1)
    return LanguageModel(
        counts, n_texts, n_words + n_texts, n_distinct + n_eos, lexicon, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two scores for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the text
    under the model, and ``base_score`` is the same under an add-one smoothed unigram model built
    from the same counts. A null or empty text is scored as a single end-of-text token.

    Every row is scored independently and without truncation, including duplicates and rows with a
    null id. Other columns are ignored. Empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network)
    )
    n_texts = model.n_texts

    def score_batch(texts: Texts) -> Columns:
        lexicon, network = broadcast_model.value
        words, word_ids, trigrams = lexicon.read(texts)
        log_scales = (
            network.log_probabilities(trigrams) - np.log(lexicon.shares)[trigrams[:, 2]]
        )
        log_counts = np.log10(np.r_[lexicon.counts, 0] + 1)[word_ids]
        n_rare = sum_segments(word_ids < 0, words.bounds)
        return [
            words.counts + 1,
            words.counts - n_rare + min(n_texts, 1),
            sum_segments(log_counts, words.bounds, np.float64) + log10(n_texts + 1),
            sum_segments(log_scales, sizes_to_offsets(words.counts + 1), np.float64)
            / np.log(10),
            pa.LargeListArray.from_arrays(
                sizes_to_offsets(n_rare), words.arrow().filter(word_ids < 0)
            ),
        ]

    schema = "n_tokens bigint, n_known bigint, shares double, per_share double, rare array<string>"
    scored = materialize(
        map_texts(docs, score_batch, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_words = scored.select("row", explode("rare").alias("word"))
    # Sum as decimals so that the result does not depend on row order.
    log_count = F.log10(col("count") + 1).cast("decimal(18, 15)")
    rare_stats = (
        lookup_join(rare_words, model.counts, "word", "inner")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log_count).cast("double").alias("rare_shares"),
        )
    )
    log_count_sum = col("shares") + coalesce("rare_shares", lit(0.0))
    log_normalizer = log10(model.n_tokens + model.n_distinct + 1)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
        (log_count_sum + col("per_share")).alias("score"),
    )


def _words(texts: Texts) -> Pieces:
    return texts.lower().split()


def _classes(words: pa.Array, suffixes: pa.Array) -> np.ndarray:
    suffix_ids = pc.index_in(pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), suffixes)
    return suffix_ids.fill_null(_OTHER - _FIRST_NAMED).to_numpy() + _FIRST_NAMED


def _build_lexicon(
    counts: DataFrame, own_words: int, ending_classes: int, max_words: int
) -> Lexicon:
    """Build the lexicon, with smoothed counts of known words for each suffix and word symbol."""

    def collect_top(df: DataFrame, n: int) -> tuple[pa.Array, np.ndarray]:
        rows = get_top_words(df, n)
        return (
            rows["word"].combine_chunks().cast(pa.large_string()),
            rows["count"].to_numpy(),
        )

    words, word_counts = collect_top(
        counts.filter(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH), max_words
    )
    by_suffix = counts.groupBy(right("word", lit(_SUFFIX_LENGTH)).alias("word"))
    by_suffix = materialize(by_suffix.agg(F.sum(col("count") + 1).alias("count")))
    suffixes, suffix_weights = collect_top(by_suffix, ending_classes)

    symbols = _classes(words, suffixes)
    word_weights = word_counts[:own_words] + 1
    symbol_weights = np.r_[0, 0, suffix_weights, word_weights]
    np.subtract.at(symbol_weights, symbols[:own_words], word_weights)
    symbol_weights[_OTHER] = 0
    symbols[:own_words] = _FIRST_NAMED + len(suffixes) + np.arange(len(word_weights))
    return Lexicon(words, word_counts, symbols, suffixes, symbol_weights)


def _train_stage(
    docs: DataFrame, lexicon: Lexicon, initial: Bilinear, seed: list[int]
) -> Bilinear:
    """Train a replica of ``initial`` per partition and average them, weighted by token count."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast((lexicon, initial))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lexicon, network = broadcast_model.value
        network = replace(network, state=network.state.copy())
        n_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for _, texts in iter_text_slices(batches):
            trigrams = lexicon.read(texts)[2]
            network.learn(trigrams, rng)
            n_tokens += len(trigrams)
        if n_tokens:
            n_rows = len(network.state)
            yield [
                np.arange(n_rows),
                np.full(n_rows, n_tokens),
                *network.state.T.astype(np.float64),
            ]

    value_cols = [f"value_{i}" for i in range(initial.state.shape[1])]
    schema = "vector int, tokens bigint, " + ", ".join(
        f"{name} double" for name in value_cols
    )
    means = [F.sum(col(name) * col("tokens")) / F.sum("tokens") for name in value_cols]
    state = (
        map_batches(docs, train_partition, schema)
        .groupBy("vector")
        .agg(*means)
        .toArrow()
    )
    broadcast_model.destroy()
    if not len(state):
        return initial
    columns = state.sort_by("vector").columns[1:]
    return replace(initial, state=np.column_stack(columns).astype(np.float32))
