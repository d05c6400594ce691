"""Ingest CSV extracts as they arrive, resolving columns from each file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import cleaning
from tierwise.sources import customer_csv, files
from tierwise.sources.literals import literal_table
from tierwise.sources.outputs import publish
from tierwise.sources.schemas import LOADED_SCHEMA, missing_core_columns
from tierwise.sources.scratch import cached
from tierwise.sources.uploads import upload_name
from tierwise.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    start_foreach_batch,
    create_file_stream_reader,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ARRIVALS_SCHEMA = "file_name string, path string, missing_column string"


def start(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    *,
    batch_files: int = MAX_FILES_PER_TRIGGER,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that appends well-formed lines from new files to ``records`` and the rest to ``malformed_lines``.

    Columns may appear in any order, and extra columns are allowed. Every file is logged in ``arrivals``. A file missing
    a required column is rejected entirely, and the column name is recorded there. The stream carries only file paths,
    so each file is parsed once.
    """
    for table_name in ("records", "arrivals"):
        files.make_folder(spark, f"{output_dir}/{table_name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        if files.exists(spark, f"{output_dir}/arrivals/{partition}"):
            return
        names_by_path = dict(batch_df.collect())
        layouts = customer_csv.read_layouts(spark, list(names_by_path))
        missing_columns = {
            path: ", ".join(missing_core_columns(layout)) or None
            for path, layout in layouts.items()
        }
        valid_layouts = {
            path: layout
            for path, layout in layouts.items()
            if not missing_columns[path]
        }
        with cached(customer_csv.read_by_layout(spark, valid_layouts)) as parsed_df:
            publish(
                customer_csv.malformed_lines(parsed_df),
                output_dir,
                f"malformed_lines/{partition}",
            )
            publish(customer_csv.records(parsed_df), output_dir, f"records/{partition}")
        arrivals_df = literal_table(
            spark,
            [
                (name, path, missing_columns[path])
                for path, name in names_by_path.items()
            ],
            _ARRIVALS_SCHEMA,
        )
        publish(arrivals_df.coalesce(1), output_dir, f"arrivals/{partition}")

    files_df = (
        create_file_stream_reader(spark, batch_files)
        .schema(_BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .load(inbox)
    )
    return [
        start_foreach_batch(
            files_df.select("path", upload_name()),
            process_batch,
            f"{output_dir}/checkpoints/records",
            every,
        )
    ]


def stream_records(
    spark: SparkSession, output_dir: str, batch_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Return the loaded records as a stream. A batch retried after a failure may produce duplicates."""
    reader = (
        create_file_stream_reader(spark, batch_files)
        .schema(LOADED_SCHEMA)
        .option("ignoreMissingFiles", True)
    )
    return reader.parquet(f"{output_dir}/records")


def read(
    spark: SparkSession, output_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return a per-file summary of missing columns, loaded row count, and the count and totals of valid records."""
    records_df = spark.read.schema(LOADED_SCHEMA).parquet(f"{output_dir}/records")
    arrivals_df = spark.read.schema(_ARRIVALS_SCHEMA).parquet(f"{output_dir}/arrivals")
    is_clean = (cleaning.is_valid(rules) & cleaning.within_limits(rules)).eqNullSafe(
        True
    )
    totals_df = (
        records_df.withColumn("clean", is_clean)
        .groupBy("file_name")
        .agg(
            sf.expr("count(*) AS n_loaded"),
            sf.expr("count_if(clean) AS n_valid"),
            sf.expr(
                "double(sum(CAST(if(clean, pay_num, 0) AS decimal(25, 12)))) AS total_amount"
            ),
            sf.expr("sum(if(clean, pay_times, 0)) AS total_times"),
        )
    )
    uploads_df = arrivals_df.groupBy("file_name").agg(
        sf.max("missing_column").alias("missing_column")
    )
    return uploads_df.join(totals_df, "file_name", "left").fillna(0)
