"""Read and write bucketed Parquet data, which can be joined on the bucket key without a shuffle.

Spark reads bucketing metadata only from the catalog, so a path is temporarily registered to plan each read or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources import files
from tierwise.sources.scratch import temporary_table_name

_BUCKET_COUNT_FILE = "_BUCKETS"


def write_bucketed(df: DataFrame, path: str, key: str) -> None:
    """Overwrite the path with bucketed Parquet data, using one bucket per cluster core."""
    spark = df.sparkSession
    num_buckets = spark.sparkContext.defaultParallelism
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    with temporary_table_name(spark, "buckets") as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    files.write_text(spark, f"{path}/{_BUCKET_COUNT_FILE}", str(num_buckets))


def read_for_join(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Read a Parquet directory, as a bucketed table if it was written with buckets."""
    if not files.exists(spark, f"{path}/{_BUCKET_COUNT_FILE}"):
        return spark.read.schema(schema).parquet(path)
    bucket_spec = f"CLUSTERED BY ({key}) INTO {files.read_text(spark, f'{path}/{_BUCKET_COUNT_FILE}')} BUCKETS"
    location = repr(files.qualify_path(spark, path))
    with temporary_table_name(spark, "buckets") as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return spark.table(table_name)
