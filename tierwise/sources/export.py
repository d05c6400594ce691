"""Write and read the CSV export of segmented customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as sf

from tierwise.sources import files
from tierwise.sources.joining import get_concatenator
from tierwise.sources.outputs import replacing
from tierwise.sources.schemas import SEGMENT_COLUMNS, SEGMENTS_SCHEMA
from tierwise.sources.scratch import staged

# Leading and trailing whitespace in an id is significant.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Percent-encode line breaks in ids. One customer per line keeps the file splittable across tasks.
_ENCODED_ID = r"replace(replace(regexp_replace(user_id, '%(?=25|0A|0D)', '%25'), '\n', '%0A'), '\r', '%0D')"
_DECODED_ID = (
    r"replace(replace(replace(user_id, '%0A', '\n'), '%0D', '\r'), '%25', '%')"
)


def export_path(output_dir: str, single_file: bool = True) -> str:
    """Where an output folder holds the export: in one file, or in a folder of parts."""
    return f"{output_dir}/customer_segments{'.csv' if single_file else ''}"


def write_export(segments: DataFrame, output_dir: str, single_file: bool = True) -> str:
    """Export the 14 result columns with a header, replacing any previous export, and return the path.

    Tasks write part files in parallel, and the export is renamed into place only once complete. For a single file
    the parts are concatenated. Object stores do not support that, so use ``single_file=False`` to export a directory.
    """
    spark = segments.sparkSession
    path = export_path(output_dir, single_file)
    if not single_file:
        with replacing(spark, path) as temp_dir:
            _writer(segments).mode("overwrite").save(temp_dir, header=True)
        return path

    concatenate = get_concatenator(spark, path)
    with staged(spark, _writer(segments), output_dir, "export") as staging_dir:
        header_path = f"{staging_dir}/header.csv"
        merged_path = f"{staging_dir}/whole.csv"
        files.write_text(spark, header_path, ",".join(SEGMENT_COLUMNS) + "\n")
        concatenate(
            spark,
            [
                header_path,
                *files.glob(spark, f"{files.escape_glob(staging_dir)}/part-*"),
            ],
            merged_path,
        )
        files.rename(spark, merged_path, path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with its declared schema. A mismatched header or a malformed value fails the read."""
    reader = spark.read.schema(SEGMENTS_SCHEMA).options(
        header=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(path).withColumn("user_id", sf.expr(_DECODED_ID))


def _writer(segments: DataFrame) -> DataFrameWriter:
    encoded = segments.select(*SEGMENT_COLUMNS).withColumn(
        "user_id", sf.expr(_ENCODED_ID)
    )
    return encoded.write.format("csv").options(
        lineSep="\n", compression="none", **_CSV_OPTIONS
    )
