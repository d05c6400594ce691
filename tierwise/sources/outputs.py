"""Publish a job's tables under fixed names in its output directory.

Each table is written to a staging directory and then renamed, so a failed run leaves the last good version in place.
The previous version is archived in a hidden sibling directory, ``.replaced``, which the library never reads or cleans.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tierwise.sources import files

REPLACED_DIR = ".replaced"

_MAX_CONCURRENT_WRITES = 10


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory to overwrite, which replaces ``path`` if the block succeeds."""
    staging_dir = files.staging_path(path)
    yield staging_dir
    archive_folder(spark, path)
    files.rename(spark, staging_dir, path)


def archive_folder(spark: SparkSession, path: str) -> None:
    """Move a directory, if it exists, into the sibling ``.replaced`` directory with a timestamp suffix."""
    if files.exists(spark, path):
        parent_dir, _, name = path.rpartition("/")
        files.rename(
            spark,
            path,
            f"{parent_dir}/{REPLACED_DIR}/{name}.{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}",
        )


def publish(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name``, replacing any previous version, and read it back."""
    path = f"{output_dir}/{name}"
    with replacing(df.sparkSession, path) as staging_dir:
        df.write.mode("overwrite").parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_all(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish tables concurrently so small writes don't leave the cluster idle. If any write fails, none is replaced."""
    spark = next(iter(tables.values())).sparkSession
    with ExitStack() as stack, ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        staging_dirs = [
            stack.enter_context(replacing(spark, f"{output_dir}/{name}"))
            for name in tables
        ]
        writers = [
            inheritable_thread_target(spark)(df.write.mode("overwrite").parquet)
            for df in tables.values()
        ]
        for future in list(map(pool.submit, writers, staging_dirs)):
            future.result()
    return {
        name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in tables.items()
    }
