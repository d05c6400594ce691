"""Scale the shuffle partition count with input size, so larger tables get more partitions rather than larger ones.

Spark sizes tasks by compressed bytes. An aggregation with about one group per row needs many times that in memory.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from tierwise.sources import files

# About half a million payments in Parquet.
FILE_BYTES_PER_TASK = 8 << 20


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate a partition count from the size of the input files, rounded up to a multiple of the cluster's cores.

    Return None if there are no input files, or if they are small enough for Spark's default partitioning.
    """
    spark = df.sparkSession
    min_partitions = files.total_size(spark, df.inputFiles()) / FILE_BYTES_PER_TASK
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * ceil(min_partitions / num_cores) if min_partitions > 2 else None


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large DataFrame by ``keys``, so that grouping by them needs no further shuffle.

    The partition count comes from :func:`estimate_num_partitions`.
    """
    num_partitions = estimate_num_partitions(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df
