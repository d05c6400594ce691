"""Helpers for inspecting and configuring the caller's Spark session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set on the session. They must not affect query results."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def uneven_file_read_conf(spark: SparkSession) -> dict[str, str]:
    """Return read settings for skewed file sizes. With one split per core, the largest files would share a split."""
    return {
        "spark.sql.files.minPartitionNum": str(
            4 * spark.sparkContext.defaultParallelism
        )
    }
