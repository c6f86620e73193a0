"""Time travel: reconstruct earlier table versions from the files that later commits replaced."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from strata.errors import MissingInput
from strata.operators.changes import union_by_name
from strata.session import create_local_dataframe
from strata.storage.files import Location
from strata.storage.table import Table, Commit, build_data_file_glob


def list_versions(table: Table) -> DataFrame:
    """Return one row per commit: its version, timestamp, operation and number of files written."""
    rows = [
        (
            commit.number,
            datetime.fromisoformat(commit.committed_at),
            commit.operation,
            len(commit.incoming),
        )
        for commit in table.writes()
    ]
    schema = (
        "version int, committed_at timestamp_ntz, operation string, n_files_written int"
    )
    return create_local_dataframe(table.spark, rows, schema)


def read_version(table: Table, version: int) -> DataFrame:
    """Read the table as of ``version``, using its current schema."""
    if not 0 <= version <= table.number:
        raise MissingInput(f"the table at {table.path} has no version {version}")
    commit, *later_commits = table.writes(after=version - 1)
    locations = [
        table.root,
        *(table.replaced_by(c.number) for c in later_commits if c.outgoing),
    ]
    if commit.partition_by != table.partition_by or any(
        location.is_empty() for location in locations[1:]
    ):
        raise MissingInput(
            f"version {version} of {table.path} is purged or partitioned otherwise"
        )
    return _read_excluding_writes(table, locations, later_commits)


def read_retained_versions(table: Table) -> DataFrame | None:
    """Read each retained file of earlier versions once. Return None if there is no history."""
    locations = [table.root, *map(table.replaced_by, _list_replacing_versions(table))]
    if table.number < 1 and len(locations) == 1:
        return None
    return _read_excluding_writes(table, locations, [table.last_write])


def _read_excluding_writes(
    table: Table, locations: Sequence[Location], commits: Sequence[Commit]
) -> DataFrame:
    excluded = {file for commit in commits for file in commit.incoming}
    pattern = build_data_file_glob(table.partition_by)
    return union_by_name(
        table.read_files(
            [file for file in location.names(pattern) if file not in excluded], location
        )
        for location in locations
    )


def _list_replacing_versions(table: Table) -> list[int]:
    return sorted(map(int, (table.beside / "replaced").names()))


def list_expired_folders(table: Table, keep_versions: int = 1) -> list[str]:
    """List directories of replaced files that the latest ``keep_versions`` versions do not need.

    The library never deletes them. Use the storage system's lifecycle policy to reclaim the space
    and permanently erase deleted rows. Only ``read_version`` depends on them.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    oldest_retained = table.number - keep_versions + 1
    return [
        str(table.replaced_by(v))
        for v in _list_replacing_versions(table)
        if v <= oldest_retained
    ]
