"""Incremental Bronze reads driven by a watermark control table.

The control table is an append-only log of (``tabela``, ``watermark``). A table's watermark is its
maximum entry, so it can never move backwards or become null.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strata.functions.times import timestamp_ntz_literal
from strata.session import create_local_dataframe, run_concurrently
from strata.sources.dataset import SCHEMAS
from strata.storage.table import Table


@dataclass(frozen=True)
class Increment:
    """The Bronze rows loaded after ``old_mark``, up to and including ``new_mark``."""

    rows: DataFrame
    old_mark: datetime | None
    new_mark: datetime | None

    @property
    def is_empty(self) -> bool:
        return self.new_mark == self.old_mark


def read_watermarks(control_table: Table) -> dict[str, datetime | None]:
    if not control_table.exists:
        return {}
    return dict(
        control_table.read().groupBy("tabela").agg(F.max("watermark")).collect()
    )


def advance_watermarks(
    control_table: Table, increments: Mapping[str, Increment]
) -> None:
    """Append the new watermarks. Call this only after the increments have been safely written."""
    entries = [
        (name, inc.new_mark) for name, inc in increments.items() if not inc.is_empty
    ]
    if entries:
        watermarks = create_local_dataframe(
            control_table.spark, entries, SCHEMAS["controle_carga"]
        )
        control_table.refresh().write(watermarks, "append")


def read_increment(bronze: DataFrame, watermark: datetime | None) -> Increment:
    """Read the rows loaded strictly after ``watermark``, or all rows if it is ``None``.

    A scan of two metadata columns finds the new watermark and the earliest affected load date, so
    the read prunes all older partitions and is not affected by concurrent loads.
    """
    new_df = (
        bronze
        if watermark is None
        else bronze.filter(col("ingestao_ts") > timestamp_ntz_literal(watermark))
    )
    new_watermark, min_load_date = new_df.agg(
        F.max("ingestao_ts"), F.min("dt_ingestao")
    ).first()
    if new_watermark is None:
        return Increment(bronze.limit(0), watermark, watermark)
    in_range = (col("dt_ingestao") >= min_load_date) & (
        col("ingestao_ts") <= timestamp_ntz_literal(new_watermark)
    )
    return Increment(new_df.filter(in_range), watermark, new_watermark)


def extract_increments(
    sources: Mapping[str, DataFrame], control_table: Table, output_root: str
) -> dict[str, Increment]:
    """Write each source's increment, if any, to its own folder, then advance the watermarks.

    The folder is named after the old watermark, so retrying a run that failed before saving the
    watermarks overwrites its earlier output. The returned increments read from the written files.
    """
    watermarks = read_watermarks(control_table)

    def extract(name: str) -> Increment:
        increment = read_increment(sources[name], watermarks.get(name))
        if increment.is_empty:
            return increment
        start = (
            f"{increment.old_mark:%Y%m%dT%H%M%S%f}" if increment.old_mark else "start"
        )
        output = Table(control_table.spark, f"{output_root}/{name}/after_{start}")
        return replace(increment, rows=output.write(increment.rows, "replace").read())

    jobs = [partial(extract, name) for name in sources]
    increments = dict(zip(sources, run_concurrently(control_table.spark, jobs)))
    advance_watermarks(control_table, increments)
    return increments
