"""List and read files in the landing zone, laid out as ``<table>/dt=YYYY-MM-DD/<file>``."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from sys import intern

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from strata.errors import MissingInput
from strata.storage.files import Location, escape_glob

_MAX_CONCURRENT_READS = 16


@dataclass(frozen=True)
class LandedFiles:
    """A snapshot of one source's file listing, so that every pass reads the same files.

    Names are relative paths that start with the source folder, so they stay valid if the landing
    zone is moved.
    """

    spark: SparkSession
    root: Location
    names: tuple[str, ...]

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        folder: str,
        pattern: str = "*",
        exclude: DataFrame | None = None,
    ) -> "LandedFiles":
        """Recursively list the files under ``folder`` whose name matches a glob pattern.

        Files whose ``name`` is in ``exclude`` are removed with an anti join, which scales to any
        number of exclusions.
        """
        source = Location(spark, folder)
        if not source.exists():
            raise MissingInput(f"the input path {source} does not exist")
        root = source.parent
        options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
        listing = spark.read.load(escape_glob(str(source)), "binaryFile", **options)
        if exclude is None:
            names = map(root.relative, listing.inputFiles())
        else:
            relative_paths = listing.select(
                substr("path", lit(len(str(root / "")) + 1)).alias("name")
            )
            names = (
                name
                for (name,) in relative_paths.join(
                    exclude, "name", "left_anti"
                ).collect()
            )
        return cls(spark, root, tuple(sorted(names)))

    def first_lines(self) -> dict[str, str]:
        """Return the first line of each non-empty file, reading only a few hundred bytes of it."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
            lines = pool.map(lambda name: (self.root / name).first_line(), self.names)
        return {
            name: intern(line)
            for name, line in zip(self.names, lines)
            if line is not None
        }

    @property
    def paths(self) -> list[str]:
        return [escape_glob(f"{self.root}/{name}") for name in self.names]

    def name_of(self, uri: Column) -> Column:
        """Convert a ``_metadata.file_path`` URI to a file name relative to ``root``."""
        decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
        path = when(uri.contains("%"), decoded).otherwise(uri)
        return substr(path, lit(len(str(self.root / "")) + 1))

    def raw_lines(self, output_col: str = "payload") -> DataFrame:
        """Read each line as raw text, for formats parsed downstream such as JSON Lines or logs."""
        lines = self.spark.read.text(self.paths)
        source_file = self.name_of(col("_metadata.file_path"))
        with_lineage = lines.withColumns(
            {
                "dt_landing": extract_partition_date(source_file),
                "arquivo_origem": source_file,
            }
        )
        return with_lineage.withColumnRenamed("value", output_col)


def extract_partition_date(path: Column) -> Column:
    """Extract the date from the innermost ``dt=`` folder of a file path."""
    return regexp_extract(path, r"(?:.*/|^)dt=([^/]+)/", 1).try_cast("date")
