"""Read CSV files with different headers in a single splittable scan.

Spark's reader applies one header to all files by position, which misaligns the values of files
with reordered or missing columns. This reader parses each line using its own file's header.
Multiline records are not supported: quoted fields may contain commas and doubled quotes, but not
line breaks.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    posexplode_outer,
    size,
    when,
)

from strata.functions.parsing import csv_fields
from strata.model import AUDIT_SCHEMA
from strata.operators.joins import lookup_join
from strata.operators.projection import normalize_names
from strata.session import create_local_dataframe
from strata.sources.landing import LandedFiles, extract_partition_date

_RESERVED_COLUMNS = (*AUDIT_SCHEMA.fieldNames(), "dt_landing", "_line", "_ragged")
_ESCAPE_SUFFIX = "_landed"
_RESERVED_NAME_PATTERN = re.compile(
    f"({'|'.join(_RESERVED_COLUMNS)})({_ESCAPE_SUFFIX})*"
)
_HEADER_SCHEMA = (
    "arquivo_origem string, dt_landing date, header array<string>, names array<string>"
)


def escape_column_name(name: str) -> str:
    """Add a suffix to a source column name if it could collide with a reserved column."""
    return name + _ESCAPE_SUFFIX if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def unescape_column_name(name: str) -> str:
    """Reverse ``escape_column_name``, returning the normalized source column name."""
    return (
        name.removesuffix(_ESCAPE_SUFFIX)
        if _RESERVED_NAME_PATTERN.fullmatch(name)
        else name
    )


class CsvFiles:
    """A set of CSV files, each with its own header.

    ``headers`` has one row per file, with its raw ``header`` and normalized column ``names``.
    ``columns`` lists the distinct normalized names across all files. Headers are held in driver
    memory, like Spark's own file listing for a scan; data lines are never collected.
    """

    def __init__(self, header_lines: DataFrame, lines: DataFrame):
        """Parse and normalize each file's header.

        Both inputs need ``arquivo_origem`` and ``_line``; ``header_lines`` also needs
        ``dt_landing``.
        """
        header = csv_fields(col("_line")).alias("header")
        header_rows = header_lines.select(
            "arquivo_origem", "dt_landing", header
        ).collect()
        rows = [(*row, normalize_names(row.header)) for row in sorted(header_rows)]
        self.headers = create_local_dataframe(lines.sparkSession, rows, _HEADER_SCHEMA)
        self.columns = list(dict.fromkeys(name for *_, names in rows for name in names))
        self._lines = lines

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "CsvFiles":
        """Read all files under ``folder`` recursively, regardless of extension."""
        return cls.of(LandedFiles.under(spark, folder))

    @classmethod
    def of(cls, files: LandedFiles) -> "CsvFiles":
        """Read the given files in a single scan."""
        schema = "arquivo_origem string, _line string"
        header_lines = create_local_dataframe(
            files.spark, files.first_lines().items(), schema
        )
        source_file = files.name_of(col("_metadata.file_path")).alias("arquivo_origem")

        # Using a separator and quote character that cannot occur in a line makes the reader return
        # whole lines, while still skipping exactly the first line of each file.
        reader = files.spark.read.options(
            header=True, sep="\n", quote="\r", escape="\r"
        )
        lines = reader.csv(files.paths, "_line string").select(source_file, "_line")
        return cls(
            header_lines.withColumn(
                "dt_landing", extract_partition_date(header_lines[0])
            ),
            lines,
        )

    @classmethod
    def from_line_table(cls, table: DataFrame) -> "CsvFiles":
        """Read from a table of CSV lines (``linha``, ``arquivo``, ``dt``, ``cabecalho``)."""
        header_lines = table.select("arquivo", "cabecalho", "dt").distinct()
        return cls(
            header_lines.toDF("arquivo_origem", "_line", "dt_landing"),
            table.select("arquivo", "linha").toDF("arquivo_origem", "_line"),
        )

    def _split(self, file_metadata: DataFrame) -> DataFrame:
        joined = lookup_join(self._lines, file_metadata, "arquivo_origem", "inner")
        return joined.withColumn("fields", csv_fields(col("_line")))

    def records(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return one row per data line, with ``columns`` (default: all) as strings.

        Empty or missing values are null, and names are escaped with ``escape_column_name``. The
        data columns are followed by ``dt_landing``, ``arquivo_origem``, the raw ``_line``, and
        ``_ragged``, which flags lines whose field count differs from the header's.
        """
        columns = self.columns if columns is None else columns
        positions = array(*[array_position("names", name) - 1 for name in columns])
        file_metadata = self.headers.withColumns(
            {"positions": positions.cast("array<int>"), "width": size("names")}
        ).drop("header", "names")
        values = [
            get("fields", col("positions")[index]) for index in range(len(columns))
        ]
        return self._split(file_metadata).select(
            *[
                when(v != "", v).alias(escape_column_name(name))
                for name, v in zip(columns, values)
            ],
            "dt_landing",
            "arquivo_origem",
            "_line",
            (size("fields") != col("width")).alias("_ragged"),
        )

    def cells(self) -> DataFrame:
        """Return ``arquivo_origem``, 0-based ``position`` and ``value`` per non-empty field."""
        lines = self._split(self.headers.select("arquivo_origem"))
        # A non-outer explode would make Spark parse each line twice more to check it has fields.
        fields = posexplode_outer("fields").alias("position", "value")
        return lines.select("arquivo_origem", fields).filter(col("value") != "")
