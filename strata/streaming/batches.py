"""File stream source and exactly-once micro-batch writes to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.storage.table import Table
from strata.upkeep.compaction import compact

# A stream is its table's only writer, so it compacts its own small files at this batch interval.
BATCHES_PER_COMPACTION = 50


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Recursively read the files under ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark replays it with the same batch number and rows.

    Tables commit the batch number together with the data, which makes writes idempotent.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def id(self) -> str:
        return f"{self.stream_id}/{self.number}"

    @property
    def progress(self) -> dict[str, int]:
        return {self._key: self.number}

    @property
    def _key(self) -> str:
        return f"stream:{self.stream_id}"

    def is_in(self, table: Table) -> bool:
        return table.refresh().progress.get(self._key, -1) >= self.number

    def append(self, table: Table, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Append rows derived from this batch, unless an earlier attempt already committed them."""
        if not self.is_in(table):
            table.write(df, "append", partition_by, progress=self.progress)
        self.tidy(table)

    def tidy(self, table: Table) -> None:
        """Compact the table once every ``BATCHES_PER_COMPACTION`` batches."""
        if (self.number + 1) % BATCHES_PER_COMPACTION == 0:
            compact(table)

    def appended(self, table: Table) -> DataFrame:
        """Return the latest append's rows with this ``batch_id``, whichever attempt wrote them."""
        # The append may have been followed by compactions.
        writes_desc = map(table.write_at, range(table.number, -1, -1))
        last_append = next(
            write for write in writes_desc if write.operation == "append"
        )
        return table.read(map(tuple, last_append.partitions)).filter(
            col("batch_id") == self.id
        )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from ``checkpoint``.

    ``every`` is the processing-time trigger interval, such as "1 minute". If it is omitted, the
    query processes all available data and stops.
    """
    sc = stream.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        process_batch(
            Batch(batch_df, sc.getLocalProperty("sql.streaming.queryId"), batch_number)
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)
