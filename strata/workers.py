"""Distribute this package to the executors' Python workers."""

from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_ARCHIVE_NAME = "strata-sources.zip"
_SHIP_PACKAGE_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package once per application, so tasks can import it where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it is an archive already shipped by ``--py-files``.
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), uuid4().hex, _ARCHIVE_NAME)
        archive_path.parent.mkdir(parents=True)
        with ZipFile(archive_path, "x") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        sc.addPyFile(str(archive_path))
