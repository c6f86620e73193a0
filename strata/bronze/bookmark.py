"""Ingestion bookmarks that track which landed files a Bronze table has loaded.

Each load stages a manifest of its files and references it in the write that appends their rows.
Only manifests referenced by a committed write are added to the bookmark, so a load is atomic no
matter where it is interrupted.
"""

from uuid import uuid4

from pyspark.sql import DataFrame

from strata.sources.landing import LandedFiles
from strata.storage.files import Location, escape_glob
from strata.storage.table import Table

_LAST_FILE_LIST_KEY = "last_file_list"
_RESET_COUNT_KEY = "bookmark_resets"


def get_loaded_files(bronze: Table) -> DataFrame | None:
    """Return the ``name`` of each file loaded since the last reset, across all landing dates.

    Returns None if the bookmark is empty.
    """
    folder = _sync_bookmark_folder(bronze)
    if folder.is_empty():
        return None
    return bronze.spark.read.text(escape_glob(str(folder))).toDF("name")


def prepare_update(bronze: Table, files: LandedFiles) -> dict[str, str]:
    """Stage a manifest of ``files`` and return the progress metadata to commit with their rows."""
    manifest_name = f"{uuid4().hex}.txt"
    (_sync_bookmark_folder(bronze).parent / manifest_name).create_text(
        "\n".join(files.names)
    )
    return {_LAST_FILE_LIST_KEY: manifest_name}


def reset(bronze: Table) -> None:
    """Reset the bookmark so the next run reloads every file. Existing rows are kept."""
    _sync_bookmark_folder(bronze)
    bronze.note_progress(
        {
            _RESET_COUNT_KEY: bronze.progress.get(_RESET_COUNT_KEY, 0) + 1,
            _LAST_FILE_LIST_KEY: None,
        }
    )


def _sync_bookmark_folder(bronze: Table) -> Location:
    """Ensure the last committed manifest is in the bookmark folder, and return the folder."""
    folder = bronze.beside / f"bookmark/{bronze.progress.get(_RESET_COUNT_KEY, 0)}"
    if manifest_name := bronze.progress.get(_LAST_FILE_LIST_KEY):
        folder.make_folder()
        (folder.parent / manifest_name).ensure_moved_to(folder / manifest_name)
    return folder
