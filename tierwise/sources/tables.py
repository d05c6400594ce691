"""Readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing extract: nominally one record per customer, but with invalid values and duplicates."""
    return spark.read.schema(schemas.SUBSCRIBERS_SCHEMA).parquet(
        table_path(data_dir, "subscribers")
    )


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV uploads from branch offices, one row per raw line."""
    return spark.read.schema(schemas.UPLOAD_LINES_SCHEMA).parquet(
        table_path(data_dir, "subscriber_csv")
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of the billing extract: full-record updates and account closures."""
    return spark.read.schema(schemas.UPDATES_SCHEMA).parquet(
        table_path(data_dir, "subscriber_updates")
    )


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment ledger. Rows with the same payment_id are duplicates."""
    return spark.read.schema(schemas.PAYMENTS_SCHEMA).parquet(
        table_path(data_dir, "payments")
    )


def read_retention_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the churn labels recorded by the retention team."""
    return spark.read.schema(schemas.RETENTION_LABELS_SCHEMA).parquet(
        table_path(data_dir, "retention_labels")
    )


def read_campaign_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaign log of contacted and control group customers. Rows with the same contact_id are duplicates."""
    return spark.read.schema(schemas.CAMPAIGN_CONTACTS_SCHEMA).parquet(
        table_path(data_dir, "campaign_contacts")
    )
