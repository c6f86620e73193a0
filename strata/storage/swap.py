"""A rename-based commit protocol for safely replacing files in a Parquet directory.

Spark cannot overwrite a directory that it is reading, cannot empty a partition by dynamic
overwrite, and leaves a partial table when an overwrite fails. New files are therefore staged in a
sibling directory and then renamed into the table, while the files they replace are renamed out::

    vendas/ano=2026/mes=7/part-....snappy.parquet     table data only
    _vendas/staged/<id>/                              staged files of an in-progress write
    _vendas/writes/0000000007.json                    commit 7, logged before its renames
    _vendas/replaced/7/ano=2026/mes=7/part-...        files removed by commit 7

A write that fails before its commit is logged changes nothing. One that is interrupted afterwards
is completed by the next process to open the table.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from posixpath import dirname

from strata.storage.files import Location

_FINISHED_MARKER = "_FINISHED"
_MAX_CONCURRENT_RENAMES = 16


def collapse_emptied_folders(
    root: Location, removed_files: Iterable[str], added_files: Iterable[str]
) -> list[str]:
    """Return ``removed_files``, substituting the whole directory wherever it would be left empty."""
    target_dirs = {
        str(directory)
        for file in added_files
        for directory in PurePosixPath(file).parents
    }
    paths = set(removed_files)
    for depth in range(max((path.count("/") for path in paths), default=0), 0, -1):
        removed_by_dir = defaultdict(set)
        for path in paths:
            if path.count("/") == depth and dirname(path) not in target_dirs:
                removed_by_dir[dirname(path)].add(path)
        for directory, entries in removed_by_dir.items():
            if (root / directory).count() == len(entries):
                paths -= entries
                paths.add(directory)
    return sorted(paths)


def is_unfinished(staging_dir: Location) -> bool:
    return staging_dir.exists() and not (staging_dir / _FINISHED_MARKER).exists()


def mark_finished(staging_dir: Location) -> None:
    (staging_dir / _FINISHED_MARKER).make_folder()


def swap_files(
    root: Location,
    staging_dir: Location,
    added_files: Sequence[str],
    archive_dir: Location,
    removed_paths: Sequence[str],
) -> None:
    """Perform a commit's renames. File names are unique, so this is safe to retry at any point."""
    root.make_folder()
    _move_paths(root, archive_dir, removed_paths)
    _move_paths(staging_dir, root, added_files)


def _move_paths(source: Location, target: Location, paths: Sequence[str]) -> None:
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda directory: (target / directory).make_folder(),
                set(map(dirname, paths)),
            )
        )
        list(
            pool.map(lambda path: (source / path).ensure_moved_to(target / path), paths)
        )
