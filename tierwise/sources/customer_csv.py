"""Readers for customer CSV extracts, stored as files or as a table of raw lines.

Every reader returns *parsed lines*: ``file_name``, the six core columns, ``malformed_line`` and ``reason``. The last
two are null unless a line has the wrong number of fields (the reason is ``field_count``) or a non-numeric value in a
numeric field (the reason is the field name).
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.functions.lookups import first_match
from tierwise.functions.structs import unpack_once
from tierwise.sources import files
from tierwise.sources.schemas import (
    CORE_COLUMNS,
    CORE_SCHEMA,
    UPLOAD_FIELDS,
    column_types,
    require_core_columns,
)
from tierwise.sources.uploads import is_data_line, upload_name

# The ordered field names of a file.
Layout = tuple[str, ...]

_NUMBER_FIELDS = ("gender", "age", "pay_num", "pay_times")

# Spark also parses 30d or 0x1p3 as a double, so the amount is read as a string and validated with a regex.
_IS_AMOUNT = (
    r"pay_num RLIKE '\\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z'"
)

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed_line",
    # A line with more fields than this fails the task instead of being marked as malformed.
    "maxColumns": "1000000",
}


def read_files(
    spark: SparkSession, path: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse the CSV files at ``path``, each using its own header. Raise if a core column is missing.

    Pass ``fields`` if all files are known to share a layout, to avoid reading every header first.
    """
    if fields:
        return _parse_files(spark, [path], fields)
    paths = map(unquote, spark.read.text(path).inputFiles())
    layouts = {
        file: layout
        for file, layout in read_layouts(spark, list(paths)).items()
        if layout
    }
    for file, layout in layouts.items():
        require_core_columns(layout, f"the header of {file}")
    return read_by_layout(spark, layouts)


def read_layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, Layout]:
    """Read each file's layout from its header, ignoring case. Non-core and duplicate columns are named by position."""
    layouts = {}
    for path, header in zip(paths, files.read_first_lines(spark, paths)):
        names = [
            name.strip(' \t"').lower()
            for name in next(csv.reader([header], skipinitialspace=True))
        ]
        is_core = [
            name in CORE_COLUMNS and name not in names[:index]
            for index, name in enumerate(names)
        ]
        layouts[path] = tuple(
            name if is_core[index] else f"other_{index}"
            for index, name in enumerate(names)
        )
    return layouts


def read_by_layout(spark: SparkSession, layouts: Mapping[str, Layout]) -> DataFrame:
    """Parse files with one scan per distinct layout. Every layout must include all core columns."""
    patterns_by_layout = defaultdict(list)
    for path, layout in layouts.items():
        patterns_by_layout[layout].append(files.escape_glob(path))
    scans = [
        _parse_files(spark, paths, layout)
        for layout, paths in (patterns_by_layout or {CORE_COLUMNS: []}).items()
    ]
    return reduce(DataFrame.union, scans)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of (file_name, line_no, line).

    The result keeps ``line_no`` and adds ``is_data``, which is false for headers and blank lines.
    """
    record = sf.from_csv("line", _schema(UPLOAD_FIELDS), _CSV_OPTIONS)
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        is_data_line().alias("is_data"),
        unpack_once(record),
    )
    return _validate_parsed_lines(
        parsed, sf.col("line"), UPLOAD_FIELDS, "line_no", "is_data"
    )


def split_fields(line: Column, fields: Sequence[str] = UPLOAD_FIELDS) -> Column:
    """Split a line into a struct of trimmed, unquoted strings. Only a wrong field count marks it as malformed."""
    return sf.from_csv(
        line,
        ", ".join(
            f"{_quote_identifier(name)} string" for name in (*fields, "malformed_line")
        ),
        _CSV_OPTIONS,
    )


def records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed lines as typed customer records, with their file name."""
    return parsed.filter("malformed_line IS NULL").select("file_name", *CORE_COLUMNS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location, text and rejection reason."""
    return (
        parsed.filter("malformed_line IS NOT NULL")
        .drop(*CORE_COLUMNS)
        .withColumnRenamed("malformed_line", "line")
    )


def _schema(fields: Sequence[str]) -> str:
    """Build the DDL read schema: integer columns keep their types; the rest and ``malformed_line`` are strings."""
    types = column_types(CORE_SCHEMA) | {"pay_num": "string"}
    return ", ".join(
        f"{_quote_identifier(name)} {types.get(name, 'string')}"
        for name in (*fields, "malformed_line")
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _parse_files(
    spark: SparkSession, paths: list[str], fields: Sequence[str]
) -> DataFrame:
    """Parse CSV files that share a layout.

    Spark keeps the raw text only for lines it rejects, so a line with just an invalid amount is rebuilt from its fields.
    """
    scan = (
        spark.read.schema(_schema(fields))
        .options(header=True, **_CSV_OPTIONS)
        .csv(paths)
    )
    # The CSV reader validates only the columns it reads, so select them all to prevent column pruning.
    record = sf.struct(*map(_quote_identifier, fields), "malformed_line")
    parsed = scan.select(upload_name().alias("file_name"), unpack_once(record))
    csv_values = [
        _quote_csv_field(sf.col(_quote_identifier(name)).cast("string"))
        for name in fields
    ]
    return _validate_parsed_lines(
        parsed, sf.array_join(sf.array(*csv_values), ",", ""), fields
    )


def _quote_csv_field(value: Column) -> Column:
    quoted = sf.concat(
        sf.lit('"'), sf.replace(value, sf.lit('"'), sf.lit('""')), sf.lit('"')
    )
    return sf.when(value.rlike('[,"]'), quoted).otherwise(value)


def _validate_parsed_lines(
    parsed: DataFrame, line: Column, fields: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Validate and cast the amount, and report the first parse error of each malformed line."""
    malformed = sf.coalesce("malformed_line", sf.when(~sf.expr(_IS_AMOUNT), line))
    amount = sf.expr(f"CASE WHEN {_IS_AMOUNT} THEN double(pay_num) END")
    reason = sf.transform(
        sf.array(split_fields(sf.col("malformed_line"), fields)), _first_parse_error
    )[0]
    validated = parsed.withColumns({"malformed_line": malformed, "pay_num": amount})
    return validated.select(
        "file_name",
        *extra_columns,
        *CORE_COLUMNS,
        "malformed_line",
        reason.alias("reason"),
    )


def _first_parse_error(texts: Column) -> Column:
    cast_failures = {
        name: texts[name].isNotNull() & sf.isnull(name) for name in _NUMBER_FIELDS
    }
    return first_match(
        {"field_count": texts["malformed_line"].isNotNull(), **cast_failures}
    )
