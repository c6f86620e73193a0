"""Schema validation for landed CSV files.

Provides permissive, validated and strict modes, plus type inference and schema drift reports.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_union,
    bit_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    trim,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from strata.functions.columns import concat_matching_names
from strata.functions.parsing import parse
from strata.model import Entity
from strata.operators.joins import lookup_join
from strata.operators.projection import ColumnMapping, apply_mapping
from strata.plans.metrics import MetricsObserver
from strata.sources.csv_files import CsvFiles, escape_column_name
from strata.storage.layout import as_given
from strata.storage.scratch import materialize
from strata.storage.table import Table

log = logging.getLogger(__name__)

# Candidate types, narrowest first. A value that parses as one is also valid for its wider types.
_INFERABLE_TYPES = {
    "int": (IntegerType(), ("bigint", "double")),
    "bigint": (LongType(), ("double",)),
    "double": (DoubleType(), ()),
    "timestamp": (TimestampNTZType(), ()),
}
_TYPE_BITS = {name: 1 << position for position, name in enumerate(_INFERABLE_TYPES)}


def _read_typed_records(
    files: CsvFiles, entity: Entity, decimal_comma: bool
) -> DataFrame:
    """Parse records to the schema. Unparseable fields are nulled and listed in ``unreadable``."""
    records = files.records(entity.columns)
    raw_cols = {f"_text_{name}": col(name) for name in entity.columns}
    parsed = {
        field.name: parse(col(field.name), field.dataType, decimal_comma=decimal_comma)
        for field in entity.schema
    }
    failures = {
        name: col(name).isNull() & col(f"_text_{name}").isNotNull() for name in parsed
    }
    typed = records.withColumns({**raw_cols, **parsed})
    return typed.withColumn("unreadable", concat_matching_names(failures)).drop(
        *raw_cols
    )


def _validate_records(files: CsvFiles, entity: Entity) -> DataFrame:
    """Parse records strictly, populating ``fault`` and ``raw_line`` for invalid ones."""
    missing = concat_matching_names(
        {f.name: col(f.name).isNull() for f in entity.schema if not f.nullable}
    )
    error = coalesce(
        when(col("_ragged"), "field count differs from the header"),
        concat(lit("unreadable "), col("unreadable")),
        concat(lit("empty "), missing),
    )
    raw_line = when(col("fault").isNotNull(), col("_line")).alias("raw_line")
    typed = _read_typed_records(files, entity, decimal_comma=False).withColumn(
        "fault", error
    )
    return typed.select(*entity.columns, "arquivo_origem", "fault", raw_line)


def read_permissive(files: CsvFiles, entity: Entity) -> DataFrame:
    """Read every row with best-effort parsing, accepting decimal commas and trimming strings.

    Rows with unparseable fields list them in ``unreadable`` and keep their ``raw_line``.
    """
    columns = [
        (
            trim(field.name).alias(field.name)
            if field.dataType == StringType()
            else field.name
        )
        for field in entity.schema
    ]
    raw_line = when(col("unreadable").isNotNull(), col("_line")).alias("raw_line")
    typed = _read_typed_records(files, entity, decimal_comma=True)
    return typed.select(*columns, "unreadable", raw_line, "arquivo_origem")


def read_validated(files: CsvFiles, entity: Entity, dead_letters: Table) -> DataFrame:
    """Return the typed rows that match the schema and append the rest to ``dead_letters``.

    A row is invalid if its field count differs from the header's, a value fails to parse, or its
    key is null.
    """
    observer = MetricsObserver(_validate_records(files, entity), bad=count("fault"))
    checked = materialize(observer.frame)
    invalid = checked.filter(col("fault").isNotNull()).select(
        "arquivo_origem", "fault", "raw_line"
    )
    dead_letters.write(invalid, "append")
    n_invalid = observer.get("bad")
    log.info(
        "%s: %d good lines, %d bad lines",
        entity.name,
        observer.get() - n_invalid,
        n_invalid,
    )
    return checked.filter(col("fault").isNull()).select(
        *entity.columns, "arquivo_origem"
    )


def load_strict(files: CsvFiles, entity: Entity, target: Table) -> DataFrame:
    """Append only fully valid files to ``target`` and return one status row per file.

    A file is rejected if its header does not match the entity's columns exactly, ignoring order
    (``bad_header``), or if any row is invalid (``bad_value``). All files are validated in a single
    scan, and rejecting one does not affect the others.
    """
    checked = materialize(_validate_records(files, entity).drop("raw_line"))
    file_stats = checked.groupBy("arquivo_origem").agg(
        count("*").alias("n_lines"), F.min("fault").alias("fault")
    )
    bad_header = sort_array("names") != lit(sorted(entity.columns))
    header_error = concat(lit("unexpected header "), array_join("header", ","))
    status = when(bad_header, "bad_header").when(col("fault").isNotNull(), "bad_value")
    results = files.headers.join(file_stats, "arquivo_origem", "left").select(
        "arquivo_origem",
        status.otherwise("loaded").alias("status"),
        coalesce("n_lines", lit(0)).alias("n_lines"),
        when(bad_header, header_error).otherwise(col("fault")).alias("error"),
    )
    observer = MetricsObserver(results, refused=count("error"))
    results = materialize(observer.frame)
    if observer.get("refused"):
        log.warning(
            "%s: refused %d of %d files",
            entity.name,
            observer.get("refused"),
            observer.get(),
        )

    valid_files = results.filter(col("error").isNull()).select("arquivo_origem")
    valid_rows = lookup_join(checked, valid_files, "arquivo_origem", "left_semi")
    target.write(
        valid_rows.select(*entity.columns, "arquivo_origem"), "append", layout=as_given
    )
    written = target.read_files(target.last_write.incoming)
    return results.join(
        written.groupBy("arquivo_origem").count(), "arquivo_origem", "left"
    ).select(
        col("arquivo_origem").alias("arquivo"),
        "status",
        "n_lines",
        coalesce("count", lit(0)).alias("n_loaded"),
        "error",
    )


def _find_compatible_types(files: CsvFiles) -> DataFrame:
    """For each file and column, return ``n_values`` and a bitmask of types valid for all values."""
    masks = [
        when(
            parse(col("value"), data_type).isNotNull(),
            sum(_TYPE_BITS[n] for n in (name, *wider)),
        )
        for name, (data_type, wider) in _INFERABLE_TYPES.items()
    ]
    # Group by the bitmask first so each value is parsed once; inside bit_and it is parsed twice.
    column_stats = (
        files.cells()
        .groupBy("arquivo_origem", "position", coalesce(*masks, lit(0)).alias("fits"))
        .count()
        .groupBy("arquivo_origem", "position")
        .agg(F.sum("count").alias("n_values"), bit_and("fits").alias("fits"))
    )
    headers = files.headers.select(
        "arquivo_origem", posexplode("names").alias("position", "name")
    )
    return headers.join(column_stats, ["arquivo_origem", "position"], "left")


def _pick_narrowest_type(type_mask: Column) -> Column:
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))


def infer_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type valid for all values per file and column, falling back to string."""
    return _find_compatible_types(files).select(
        col("arquivo_origem").alias("arquivo"),
        (col("position") + 1).alias("column_position"),
        col("name").alias("column_name"),
        coalesce("n_values", lit(0)).alias("n_values"),
        _pick_narrowest_type(col("fits")).alias("inferred_type"),
    )


def read_inferred(files: CsvFiles) -> DataFrame:
    """Read a source with no declared schema, casting each column to its narrowest lossless type.

    Inference costs an extra scan, and one incompatible value makes its column fall back to string.
    """
    types = dict(
        _find_compatible_types(files)
        .groupBy("name")
        .agg(_pick_narrowest_type(bit_and("fits")))
        .collect()
    )
    mapping = [
        ColumnMapping(escape_column_name(name), name, types[name])
        for name in files.columns
    ]
    return apply_mapping(files.records(), mapping)


def detect_schema_drift(files: CsvFiles, entity: Entity) -> DataFrame:
    """Report drift from the entity's schema, with one row per file, column and finding.

    A column can be ``missing``, ``extra``, ``respelled`` or ``moved``, and the key can be null in
    some rows (``null_key``). ``n_lines`` is the number of affected rows.
    """
    counts = (
        files.records([entity.key])
        .groupBy("arquivo_origem")
        .agg(
            count("*").alias("n_all"),
            count_if(col(entity.key).isNull()).alias("n_no_key"),
        )
    )
    expected = lit(entity.columns)
    name = col("column_name")
    actual_pos = array_position("names", name)
    expected_pos = array_position(expected, name)
    in_both = (actual_pos > 0) & (expected_pos > 0)
    findings = {
        "missing": actual_pos == 0,
        "extra": expected_pos == 0,
        "respelled": in_both & (get("header", (actual_pos - 1).cast("int")) != name),
        "moved": in_both & (actual_pos != expected_pos),
        "null_key": in_both & (name == entity.key) & (col("n_no_key") > 0),
    }
    n_affected = when(col("finding") == "null_key", col("n_no_key")).otherwise(
        col("n_all")
    )
    return (
        files.headers.join(counts, "arquivo_origem", "left")
        .withColumn("column_name", explode(array_union(expected, "names")))
        .withColumn("finding", explode(split(concat_matching_names(findings), ",")))
        .select(
            lit(entity.name).alias("tabela"),
            col("arquivo_origem").alias("arquivo"),
            "column_name",
            "finding",
            coalesce(n_affected, lit(0)).alias("n_lines"),
        )
    )
