"""Rebuild CSV files from the archive of uploaded lines.

A single upload can be a large share of the archive, so each is written in parallel to a partition directory,
``upload=<file name>.parts``. Every part file starts with the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as sf

from tierwise.sources.schemas import UPLOAD_FIELDS
from tierwise.sources.scratch import staged

# The suffix also stops partition type inference from reading a name like "007" as a number, or an empty one as null.
_FOLDER_SUFFIX = ".parts"

# Make the CSV writer emit a single column verbatim, with the column name as the header.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "sep": "\x01",
    "comment": "\x01",
    "quote": "",
    "escape": "",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_data_line() -> Column:
    """Return a predicate that excludes each file's header line and blank lines."""
    return sf.expr("line_no > 1 AND btrim(line, ' \t') <> ''")


def unpack_uploads(
    lines: DataFrame, target_dir: str, fields: Sequence[str] = UPLOAD_FIELDS
) -> None:
    """Append a table of (file_name, line_no, line) to ``target_dir`` as CSV files with ``fields`` as the header.

    Each task writes the lines it read, so there is no shuffle and line order is not preserved.
    """
    _line_writer(lines, fields).mode("append").save(target_dir)


def temporary_upload_folder(
    lines: DataFrame, output_dir: str
) -> AbstractContextManager[str]:
    """Stage the uploads as CSV files under ``output_dir`` for the duration of the block."""
    return staged(
        lines.sparkSession, _line_writer(lines, UPLOAD_FIELDS), output_dir, "uploads"
    )


def upload_name() -> Column:
    """Return a row's upload name: from its partition directory if unpacked, otherwise from its file name."""
    parent = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    value = f"substring({parent}, {len('upload=') + 1}, length({parent}) - {len('upload=' + _FOLDER_SUFFIX)})"
    name = f"if({parent} LIKE 'upload=%{_FOLDER_SUFFIX}', {_percent_decode_sql(value)}, _metadata.file_name)"
    return sf.expr(_percent_decode_sql(name))


def list_uploads(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of every file at ``path`` without reading it. An upload appears once per part file."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(upload_name().alias("file_name"))
    )


def _line_writer(lines: DataFrame, fields: Sequence[str]) -> DataFrameWriter:
    partition_expr = f"concat(file_name, '{_FOLDER_SUFFIX}')"
    line_expr = "if(line_no > 1, line, NULL)"
    df = lines.selectExpr(
        f"{partition_expr} AS upload", f"{line_expr} AS `{','.join(fields)}`"
    )
    return df.write.partitionBy("upload").format("csv").options(**_VERBATIM_CSV_OPTIONS)


def _percent_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
