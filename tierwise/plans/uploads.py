"""Ingestion and validation of the CSV files uploaded by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs.loading import load_uploads
from tierwise.jobs.quarantine import quarantine_lines
from tierwise.operators import upload_audit
from tierwise.sources import customer_csv
from tierwise.sources.schemas import UPLOAD_FIELDS
from tierwise.sources.scratch import create_scratch_folder, temporary_table_name
from tierwise.sources.tables import read_upload_lines
from tierwise.sources.uploads import unpack_uploads, temporary_upload_folder


def read_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the uploaded files into typed, trimmed records, keeping duplicates."""
    upload_dir = create_scratch_folder(spark, "uploads")
    unpack_uploads(read_upload_lines(spark, data_dir), upload_dir)
    return customer_csv.records(
        customer_csv.read_files(spark, upload_dir, UPLOAD_FIELDS)
    )


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines with their file name, line number and reason so branches can correct them."""
    return quarantine_lines(
        read_upload_lines(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type per column and file to detect numeric-looking IDs and text in numeric columns."""
    return upload_audit.infer_column_types(read_upload_lines(spark, data_dir))


def load_customer_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into a warehouse table, and return total, malformed and loaded line counts per file."""
    lines = read_upload_lines(spark, data_dir)
    output_dir = create_scratch_folder(spark, "load")
    with temporary_upload_folder(lines, output_dir) as upload_dir, temporary_table_name(
        spark, "customers"
    ) as table:
        return load_uploads(spark, upload_dir, table, output_dir, UPLOAD_FIELDS)
