"""Read and write tables in the session catalog, which may be backed by a Hive metastore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from tierwise.sources import files
from tierwise.sources.outputs import publish
from tierwise.sources.schemas import CORE_SCHEMA, column_types, require_core_columns


def create_table_if_not_exists(
    spark: SparkSession, name: str, schema: str, location: str | None = None
) -> None:
    """Create a Parquet table if it does not exist: external if ``location`` is given, otherwise managed."""
    if not spark.catalog.tableExists(name):
        path = location and files.qualify_path(spark, location)
        spark.catalog.createTable(name, path, "parquet", StructType.fromDDL(schema))


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet files as an external table. Dropping the table does not delete the files."""
    spark.catalog.createTable(name, files.qualify_path(spark, path), "parquet")


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite an existing table with ``df``, preserving its definition, and return the table.

    An unpartitioned, unbucketed Parquet table keeps its old rows if the write fails. Other tables follow the
    overwrite semantics of their format.
    """
    spark = df.sparkSession
    conformed = df.select(*spark.table(name).columns).to(spark.table(name).schema)
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    has_flat_layout = metadata.keys().isdisjoint(
        ["# Partition Information", "Num Buckets"]
    )
    if has_flat_layout and metadata.get("Provider", "").lower() == "parquet":
        parent_dir, _, table_dir = metadata["Location"].rstrip("/").rpartition("/")
        publish(conformed, parent_dir, table_dir)
        spark.catalog.refreshTable(name)
    else:
        conformed.write.insertInto(name, overwrite=True)
    return spark.table(name)


def read_customer_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the six core columns of a table, cast to their declared types.

    Numeric ids and date or timestamp values become strings in the billing extract's format.
    """
    df = spark.table(name)
    require_core_columns(df.columns, f"table {name}")
    if isinstance(
        df.select("last_pay_time").schema[0].dataType,
        (DateType, TimestampType, TimestampNTZType),
    ):
        df = df.withColumn("last_pay_time", sf.date_format("last_pay_time", "yyyy/M/d"))
    return df.selectExpr(
        *[
            f"{dtype}({column}) AS {column}"
            for column, dtype in column_types(CORE_SCHEMA).items()
        ]
    )
