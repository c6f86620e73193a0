"""Apply vectorized functions to a ``text`` column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm.texts import Texts
from strata.workers import ship_package

SLICE_BYTES = 1 << 21

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``func`` through ``mapInArrow``, casting the columns it yields to ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                (
                    column.cast(dtype)
                    if isinstance(column, pa.Array)
                    else pa.array(column, dtype)
                )
                for column, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_and_cast, spark_schema)


def slice_by_bytes(text: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` each. A text is never split."""
    ends = np.cumsum(pc.binary_length(text).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // target_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(text)])
    )


def _sanitize_utf8(text: pa.Array) -> Texts:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark does not validate string encoding."""
    texts = Texts.of(text)
    try:
        texts.arrow().validate(full=True)
    except pa.ArrowInvalid:
        return Texts.of(pa.array(texts.strings(), pa.large_string()))
    return texts


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield batch slices with their sanitized texts, sized to bound a task's memory usage."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice], _sanitize_utf8(batch["text"][row_slice])


def map_texts(
    docs: DataFrame,
    func: Callable[[Texts], Columns],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus the ``fields`` that ``func`` computes from each text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches):
            yield [*(batch[name] for name in keep), *func(texts)]

    projected_df = docs.select(*keep, "text")
    schema = StructType([*projected_df.schema.fields[:-1], *StructType.fromDDL(fields)])
    return map_batches(projected_df, process_batches, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[Texts], np.ndarray]
) -> DataFrame:
    """Filter rows by a text ``predicate``. Only the text leaves the JVM; nothing is shuffled."""

    @arrow_udf("boolean")
    def predicate_udf(text: pa.Array) -> pa.Array:
        mask = np.zeros(len(text), bool)
        for row_slice in slice_by_bytes(text, SLICE_BYTES):
            mask[row_slice] = predicate(_sanitize_utf8(text[row_slice]))
        return pa.array(mask)

    ship_package(docs.sparkSession)
    return docs.where(predicate_udf("text"))
