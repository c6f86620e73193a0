"""Count word frequencies across a corpus and select the most frequent words."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from strata.llm.batches import SLICE_BYTES, Columns, map_batches, iter_text_slices
from strata.llm.texts import Texts


def count_words(docs: DataFrame, tokenize: Callable[[Texts], Texts]) -> DataFrame:
    """Return each ``word`` and its ``count``, pre-aggregating within tasks before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, texts in iter_text_slices(batches, 4 * SLICE_BYTES):
            yield pc.value_counts(tokenize(texts).arrow()).flatten()

    partial_counts = map_batches(
        docs.select("text"), count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_top_words(counts: DataFrame, n: int) -> pa.Table:
    """Return the top ``n`` rows of a materialized table by ``count``, breaking ties by ``word``.

    Filtering on the n-th highest count first avoids having every task send its own top n.
    """
    histogram = counts.groupBy("count").agg(count("*").alias("words"))
    min_count = 0
    total_words = 0
    for min_count, num_words in histogram.orderBy(desc("count")).take(n):
        if (total_words := total_words + num_words) >= n:
            break
    candidates = counts.filter(col("count") >= min_count)
    return candidates.orderBy(desc("count"), "word").limit(n).toArrow()
