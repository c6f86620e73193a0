"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from strata.errors import WriteConflictError

# Spark's readers skip names that start with an underscore or a dot.
VISIBLE_FILE_GLOB = "[^_.]*"

_BLANK_BYTES = bytes(range(ord(" ") + 1))
_SCHEME_AND_HOST = re.compile(r"^[^:/]+:(//[^/]*)?")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory. ``str`` returns its fully qualified path and ``/`` a child location."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(self._settings)
        self._text = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return self._on_same_system(f"{self._text.rstrip('/')}/{name}")

    def _java(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)

    def _on_same_system(self, qualified_path: str) -> "Location":
        location = copy(self)
        location._text = qualified_path
        return location

    @property
    def _path(self) -> JavaObject:
        return self._to_path(self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return self._on_same_system((self._path.getParent() or self._path).toString())

    def relative(self, uri: str) -> str:
        """Convert a file URI reported by Spark to a decoded path relative to this directory."""
        file_path, base_path = (
            _SCHEME_AND_HOST.sub("", path) for path in (unquote(uri), self._text)
        )
        return file_path.removeprefix(base_path).lstrip("/")

    def is_at(self, path: str) -> bool:
        """Return whether a catalog path, which may be URL-encoded, refers to this location."""
        return self._text in (
            self._to_path(variant).toString() for variant in (path, unquote(path))
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def count(self, pattern: str = VISIBLE_FILE_GLOB) -> int:
        """Count the files and directories under this one that match a glob pattern."""
        return len(self._matches(pattern))

    def is_empty(self) -> bool:
        """Return whether this directory is empty, ignoring markers and other hidden files."""
        return self.count() == 0

    def folders(self, pattern: str = VISIBLE_FILE_GLOB) -> list[str]:
        """Return the sorted relative paths of directories that match a glob pattern."""
        statuses = self._matches(pattern)
        paths = [
            status.getPath().toString() for status in statuses if status.isDirectory()
        ]
        return sorted(path.removeprefix(f"{self}/") for path in paths)

    def names(self, pattern: str = VISIBLE_FILE_GLOB) -> list[str]:
        """Return the sorted relative paths of files and directories that match a glob pattern."""
        if not (statuses := self._matches(pattern)):
            return []
        # Fetching a single string from the JVM is much faster than one Py4J call per file.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return sorted(f",{joined_paths}".split(f",{self / ''}")[1:])

    def _matches(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._to_path(f"{escape_glob(self._text)}/{pattern}"))
            or []
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self.make_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)
            self._fs.cancelDeleteOnExit(temp_dir._path)

    @contextmanager
    def working_folder(
        self, keep_on_failure: Callable[["Location"], bool]
    ) -> Iterator["Location"]:
        """Like ``temporary_folder``, but the directory survives a crash.

        It is also kept after an exception if ``keep_on_failure`` returns True.
        """
        work_dir = self / uuid4().hex
        work_dir.make_folder()
        try:
            yield work_dir
        except Exception:
            if not keep_on_failure(work_dir):
                self._fs.delete(work_dir._path, True)
            raise
        self._fs.delete(work_dir._path, True)

    def ensure_moved_to(self, target: "Location") -> None:
        """Rename to ``target``, unless this or another process has already done so."""
        try:
            self.move_to(target)
        except (WriteConflictError, Py4JJavaError):
            if self.exists() or not target.exists():
                raise

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, raising ``WriteConflictError`` rather than overwriting it."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise WriteConflictError(f"{target} was written by someone else")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Return the first non-blank line of a text file, decompressing it if needed."""
        codecs = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        )
        codec = codecs.getCodec(self._path)
        stream = self._fs.open(self._path)
        try:
            stream, buffer = codec.createInputStream(stream) if codec else stream, b""
            while True:
                chunk = stream.readNBytes(max(512, len(buffer)))
                buffer = (buffer + chunk).removeprefix(BOM_UTF8) + (
                    b"" if chunk else b"\n"
                )
                lines = [
                    line
                    for line in re.split(rb"[\r\n]", buffer)[:-1]
                    if line.strip(_BLANK_BYTES)
                ]
                if lines or not chunk:
                    return lines[0].decode(errors="replace") if lines else None
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_file = self._on_same_system(f"{self}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)
