"""Tables stored as plain directories of partitioned Parquet, which any tool can read by path."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.types import StructType

from strata.errors import MissingInput, SchemaMismatchError
from strata.functions.columns import quoted
from strata.functions.times import utc_now
from strata.session import create_local_dataframe, run_concurrently
from strata.storage import catalog, swap
from strata.storage.files import VISIBLE_FILE_GLOB, Location, escape_glob
from strata.storage.journal import TransactionLog
from strata.storage.layout import Layout, Partition, as_given, write_parquet
from strata.storage.scratch import new_scratch_path

WRITE_MODES = ("append", "replace", "replace_partitions")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


@dataclass(frozen=True)
class Commit:
    """A transaction log entry: the files that a write adds and removes, and its job's progress."""

    number: int
    committed_at: str
    operation: str
    columns: dict
    partition_by: list[str]
    catalog_name: str | None
    progress: dict[str, Any]
    staged: str
    incoming: list[str]
    outgoing: list[str]
    partitions: list[list[str | None]]


class Table:
    """A Parquet table at ``path``, with an optional catalog ``name`` (``database.table``).

    The directory may also have been written by another tool. Writes go through ``storage.swap``.
    If another writer has committed since this instance was opened, its next write raises
    ``WriteConflictError``. A DataFrame from ``read`` is valid until its files are replaced.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.root = Location(spark, path)
        self.beside = self.root.parent / f"_{self.root.name}"
        self.last_write: Commit | None = None
        self._name = name
        self._notes = TransactionLog(self.beside / "writes")
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Table":
        """Return a new temporary table that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark))

    def refresh(self) -> "Table":
        """Load the latest commit from the log and complete it if it was interrupted."""
        self.last_write = self._newest_write()
        if self.last_write and swap.is_unfinished(self.beside / self.last_write.staged):
            self._exchange(self.last_write)
        return self

    @property
    def path(self) -> str:
        return str(self.root)

    @property
    def name(self) -> str | None:
        """The catalog name. Commits record it, so path-only jobs also keep the catalog in sync."""
        return self._name or (self.last_write and self.last_write.catalog_name)

    @property
    def exists(self) -> bool:
        return self.last_write is not None or not self.root.is_empty()

    @property
    def number(self) -> int:
        """The current version, starting at 0, or -1 before the first commit."""
        return self.last_write.number if self.last_write else -1

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata that writers committed with their data, such as a batch ID."""
        return dict(self.last_write.progress) if self.last_write else {}

    @property
    def partition_by(self) -> list[str]:
        if self.last_write:
            return self.last_write.partition_by
        columns, directory = [], self.root
        while children := directory.folders(f"{VISIBLE_FILE_GLOB}=*"):
            columns.append(children[0].partition("=")[0])
            directory = directory / children[0]
        return columns

    @property
    def schema(self) -> StructType:
        """The schema of the latest commit, falling back to the merged schema of the data files."""
        if self.last_write:
            return StructType.fromJson(self.last_write.columns)
        if not self.exists:
            raise MissingInput(f"there is no table at {self.path}")
        return self.spark.read.parquet(escape_glob(self.path), mergeSchema=True).schema

    @property
    def partitions(self) -> set[Partition]:
        return set(self._folders().values())

    def write_at(self, version: int) -> Commit:
        return Commit(**self._notes.read(version))

    def writes(self, after: int = -1) -> list[Commit]:
        return [self.write_at(version) for version in range(after + 1, self.number + 1)]

    def changed_partitions(self, since: int) -> set[Partition]:
        """Return the partitions whose rows were written or dropped after version ``since``."""
        commits = [
            commit for commit in self.writes(since) if commit.operation != "compact"
        ]
        return {
            tuple(partition) for commit in commits for partition in commit.partitions
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of any others."""
        return self.read_files(
            [""] if partitions is None else self._folders(partitions)
        )

    def read_files(
        self, paths: Iterable[str], base_dir: Location | None = None
    ) -> DataFrame:
        """Read files or directories relative to ``base_dir``, which defaults to the table root."""
        schema, base = self.schema, base_dir or self.root
        paths = [escape_glob(str(base / path)) for path in paths]
        df = self.spark.read.load(paths, "parquet", schema, basePath=str(base))
        return df.select(*map(quoted, schema.fieldNames()))

    def files(self) -> DataFrame:
        """Return each data file's partition values, ``file`` and ``length``, without opening it."""
        table_schema = self.schema
        partition_by = self.partition_by
        schema = StructType(
            [
                *StructType.fromDDL(_BINARY_FILE_SCHEMA),
                *(table_schema[n] for n in partition_by),
            ]
        )
        if self.root.is_empty():
            listing_df = create_local_dataframe(self.spark, [], schema)
        else:
            listing_df = self.spark.read.load(
                escape_glob(self.path), "binaryFile", schema
            )
        relative_path = substr("path", lit(len(self.path) + 2)).alias("file")
        return listing_df.select(*partition_by, relative_path, "length")

    def file_names(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """List the data files of the given partitions (default: all), relative to the table root."""
        if partitions is None:
            return self.root.names(build_data_file_glob(self.partition_by))
        patterns = [
            f"{escape_glob(directory)}/{VISIBLE_FILE_GLOB}"
            for directory in self._folders(partitions)
        ]
        return [file for pattern in patterns for file in self.root.names(pattern)]

    def write(
        self,
        df: DataFrame,
        mode: str,
        partition_by: Sequence[str] | None = None,
        *,
        partitions: Iterable[Partition] = (),
        max_rows_per_file: int | None = None,
        layout: Layout | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> "Table":
        """Write Snappy Parquet, committing the data and ``progress`` atomically.

        ``append`` adds rows and may add columns. ``replace`` overwrites the whole table.
        ``replace_partitions`` overwrites the partitions present in ``df`` and empties any others
        listed in ``partitions``. ``partition_by`` defaults to the table's current partitioning.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        partition_by = self.partition_by if partition_by is None else list(partition_by)
        is_full_load = mode == "replace" or not self.exists
        schema = df.schema if is_full_load else self._widened(df.schema, partition_by)
        with self._staging() as staging_dir:
            options = {"max_rows_per_file": max_rows_per_file, "layout": layout}
            write_parquet(df, str(staging_dir), partition_by, append=True, **options)
            if mode == "replace_partitions":
                staged_files = staging_dir.names(build_data_file_glob(partition_by))
                partitions = {
                    *partitions,
                    *(parse_partition_path(f, partition_by) for f in staged_files),
                }
            removed_files = (
                []
                if mode == "append"
                else self.file_names(None if is_full_load else partitions)
            )
            return self._commit(
                mode, staging_dir, removed_files, progress, schema, partition_by
            )

    def replace_files(
        self,
        operation: str,
        files: Sequence[str],
        df: DataFrame | None = None,
        layout: Layout | None = None,
        progress: Mapping[str, Any] | None = None,
        by_folder: Mapping[str, DataFrame] | None = None,
    ) -> "Table":
        """Replace ``files`` with the rows of ``df``, which must have the table's columns.

        ``by_folder`` maps partition directories to additional rows, which are written directly
        to those directories to avoid a sort.
        """
        schema = self.schema if df is None else df.schema
        partition_by = self.partition_by
        with self._staging() as staging_dir:
            if df is not None:
                write_parquet(
                    df, str(staging_dir), partition_by, append=True, layout=layout
                )
            write_partition = partial(write_parquet, append=True, layout=as_given)
            jobs = [
                partial(
                    write_partition,
                    partition_df.drop(*partition_by),
                    str(staging_dir / directory),
                )
                for directory, partition_df in (by_folder or {}).items()
            ]
            run_concurrently(self.spark, jobs)
            return self._commit(
                operation, staging_dir, files, progress, schema, partition_by
            )

    def drop_partitions(self, partitions: Iterable[Partition]) -> "Table":
        """Drop partitions without reading or writing any rows."""
        return self.replace_files("drop_partitions", self.file_names(partitions))

    def note_progress(self, progress: Mapping[str, Any]) -> "Table":
        """Record ``progress`` in a metadata-only commit, unless it is already recorded."""
        if {**self.progress, **progress} == self.progress:
            return self.publish()
        return self.replace_files("progress", [], progress=progress)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> "Table":
        """Create an empty table if it does not already exist."""
        if self.exists:
            return self.publish()
        with self._staging() as staging_dir:
            return self._commit(
                "create", staging_dir, [], None, schema, list(partition_by)
            )

    def publish(self, changed: Iterable[Partition] = ()) -> "Table":
        """If the table has a name, register it in the catalog or sync its ``changed`` partitions."""
        if self.name:
            partition_by = self.partition_by
            is_new = catalog.register_table(
                self.spark, self.name, self.path, self.schema, partition_by
            )
            if partition_by and (is_new or (changed := set(changed))):
                existing = self._folders(None if is_new else changed)
                dropped = () if is_new else changed - set(existing.values())
                locations = {
                    str(self.root / directory): values
                    for directory, values in existing.items()
                }
                catalog.update_partitions(
                    self.spark, self.name, partition_by, locations, dropped
                )
            self.spark.catalog.refreshTable(catalog.quote_identifier(self.name))
        return self

    def _folders(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[str, Partition]:
        columns = self.partition_by
        paths = (
            self.root.names("/".join(f"{name}=*" for name in columns))
            if columns
            else [""]
        )
        discovered = {path: parse_partition_path(path, columns) for path in paths}
        selected = set(discovered.values() if partitions is None else partitions)
        return {
            path: partition
            for path, partition in discovered.items()
            if partition in selected
        }

    def _staging(self) -> AbstractContextManager[Location]:
        def is_committed(staging_dir: Location) -> bool:
            latest_commit = self._newest_write()
            return latest_commit is not None and latest_commit.staged.endswith(
                staging_dir.name
            )

        return (self.beside / "staged").working_folder(keep_on_failure=is_committed)

    def _newest_write(self) -> Commit | None:
        num_commits = len(self._notes)
        return self.write_at(num_commits - 1) if num_commits else None

    def _commit(
        self,
        operation: str,
        staging_dir: Location,
        removed_files: Sequence[str],
        progress: Mapping[str, Any] | None,
        schema: StructType,
        partition_by: list[str],
    ) -> "Table":
        if self.name and not (
            self.last_write and self.last_write.catalog_name == self.name
        ):
            catalog.describe_external_table(self.spark, self.name, self.path)
        added_files = staging_dir.names(build_data_file_glob(partition_by))
        affected_partitions = {
            parse_partition_path(file, partition_by)
            for file in (*added_files, *removed_files)
        }
        commit = Commit(
            number=self.number + 1,
            committed_at=utc_now().isoformat(),
            operation=operation,
            columns=schema.toNullable().jsonValue(),
            partition_by=partition_by,
            catalog_name=self.name,
            progress={**self.progress, **(progress or {})},
            staged=f"staged/{staging_dir.name}",
            incoming=added_files,
            outgoing=swap.collapse_emptied_folders(
                self.root, removed_files, added_files
            ),
            partitions=[list(partition) for partition in affected_partitions],
        )
        self._notes.write(commit.number, asdict(commit))
        self.last_write = commit
        return self._exchange(commit)

    def _exchange(self, commit: Commit) -> "Table":
        staging_dir = self.beside / commit.staged
        archive_dir = self.replaced_by(commit.number)
        swap.swap_files(
            self.root, staging_dir, commit.incoming, archive_dir, commit.outgoing
        )
        self.publish(map(tuple, commit.partitions))
        swap.mark_finished(staging_dir)
        return self

    def replaced_by(self, version: int) -> Location:
        """Return the directory that holds the files removed from the table in ``version``."""
        return self.beside / f"replaced/{version}"

    def _widened(
        self, incoming_schema: StructType, partition_by: list[str]
    ) -> StructType:
        """Return the table schema with new columns appended. Types and partitioning must not change."""
        if partition_by != self.partition_by:
            raise SchemaMismatchError(
                f"the table is partitioned by {self.partition_by}, not {partition_by}"
            )
        fields = {field.name.lower(): field for field in self.schema}
        for field in incoming_schema.toNullable():
            existing_field = fields.setdefault(field.name.lower(), field)
            if existing_field.dataType != field.dataType:
                raise SchemaMismatchError(
                    f"column {field.name} is stored as {existing_field.dataType.simpleString()}, "
                    f"not {field.dataType.simpleString()}"
                )
        return StructType(list(fields.values()))


def build_data_file_glob(partition_by: Sequence[str]) -> str:
    """Build the glob pattern for the data files of a directory partitioned by these columns."""
    return "/".join([*(f"{name}=*" for name in partition_by), VISIBLE_FILE_GLOB])


def parse_partition_path(path: str, columns: Sequence[str]) -> Partition:
    """Parse partition values from the Hive-style ``name=value`` segments of a relative path."""
    partition_spec = dict(part.split("=", 1) for part in path.split("/") if "=" in part)
    values = (partition_spec.get(column, _HIVE_DEFAULT_PARTITION) for column in columns)
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )
