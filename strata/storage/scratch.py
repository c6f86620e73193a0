"""Intermediate results stored in the shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strata.errors import MissingInput
from strata.storage import catalog
from strata.storage.files import Location, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.match(r"local($|\[|-cluster\[)", sc.master):
        raise MissingInput(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new shared path that is deleted, along with its siblings, on application exit."""
    return str(
        Location(spark, _get_checkpoint_root(spark)).make_temporary_folder("strata")
        / "data"
    )


@dataclass(frozen=True)
class Workspace:
    """A shared directory for intermediate results."""

    folder: str

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, so that it is computed only once.

        Use this for reused results: reads get column pruning and joins get size statistics.
        """
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit, so long-running streams do not accumulate files."""
    with Location(spark, _get_checkpoint_root(spark)).temporary_folder(
        "strata"
    ) as temp_dir:
        yield Workspace(str(temp_dir))


def materialize(df: DataFrame) -> DataFrame:
    """Like ``Workspace.materialize``, but keep the result until the application exits."""
    return Workspace(new_scratch_path(df.sparkSession)).materialize(df)


def materialize_steps(
    df: DataFrame,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Apply the steps in order, materializing each result and deleting it once the next is written."""
    if not steps:
        return df
    with workspace(df.sparkSession) as work:
        return materialize_fn(
            steps[-1](materialize_steps(df, steps[:-1], work.materialize))
        )


def freeze(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of a DataFrame, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def scratch_databases(spark: SparkSession, *layers: str) -> Iterator[str]:
    """Create a ``<prefix>_<layer>`` database per layer, yield the prefix, and drop them on exit.

    Their tables are external, so the data stays readable by path.
    """
    prefix = f"scratch_{uuid4().hex[:12]}"
    base_path = new_scratch_path(spark)
    for layer in layers:
        catalog.ensure_database(spark, f"{prefix}_{layer}", f"{base_path}/{layer}")
    try:
        yield prefix
    finally:
        for layer in layers:
            spark.sql(f"DROP DATABASE {prefix}_{layer} CASCADE")
