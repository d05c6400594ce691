"""Concatenate part files into a single file without routing the data through one process."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import SparkSession

from tierwise.sources import files

FileConcatenator = Callable[[SparkSession, Sequence[str], str], None]


def get_concatenator(spark: SparkSession, path: str) -> FileConcatenator:
    """Return the part file concatenator for the file system of ``path``.

    The concatenator creates a new file in the same directory as the parts and may remove them.

    HDFS relinks the blocks, so no data moves. On a mounted file system, tasks copy the parts to their offsets in
    parallel; executors can access the mount, since they wrote the parts. Object stores support neither approach and
    raise ``ValueError``.
    """
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    if fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat"):
        return _concat_hdfs
    if fs.getUri().getScheme() == "file":
        return _copy_in_tasks
    raise ValueError(
        f"the file system of {path} cannot join files; export a folder of parts instead"
    )


def _concat_hdfs(spark: SparkSession, parts: Sequence[str], whole: str) -> None:
    files.create(spark, whole).close()
    fs, hadoop_path = files.get_fs_and_path(spark, whole)
    fs.concat(
        hadoop_path,
        files.path_array(spark, [part for part in parts if files.size(spark, part)]),
    )


def _copy_in_tasks(spark: SparkSession, parts: Sequence[str], whole: str) -> None:
    """Copy the parts in parallel. Task retries are idempotent: they write the same bytes at the same offset."""
    offsets = accumulate((files.size(spark, part) for part in parts), initial=0)
    target, *sources = (
        files.qualify_path(spark, path).removeprefix("file:")
        for path in (whole, *parts)
    )

    def copy_part(part_and_offset: tuple[str, int]) -> None:
        part, offset = part_and_offset
        with open(part, "rb") as source, open(target, "r+b") as output:
            output.seek(offset)
            shutil.copyfileobj(source, output)

    files.create(spark, whole).close()
    sc = spark.sparkContext
    sc.parallelize(
        list(zip(sources, offsets)), min(len(parts), sc.defaultParallelism)
    ).foreach(copy_part)
