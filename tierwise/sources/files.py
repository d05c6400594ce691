"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAX_CONCURRENT_READS = 16


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = _hadoop_fs(spark).Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def total_size(spark: SparkSession, uris: Sequence[str]) -> int:
    """Return the total size in bytes of files given as percent-encoded URIs, as in ``DataFrame.inputFiles``."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    to_path = _hadoop_fs(spark).Path
    to_uri = spark.sparkContext._jvm.java.net.URI

    def get_file_size(uri: str) -> int:
        hadoop_path = to_path(to_uri(uri))
        return hadoop_path.getFileSystem(conf).getFileStatus(hadoop_path).getLen()

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return sum(pool.map(get_file_size, uris))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the first non-blank line of each UTF-8 file, compressed or not, or an empty string if it has none."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    to_path = _hadoop_fs(spark).Path
    to_reader = jvm.java.io.InputStreamReader
    to_buffered = jvm.java.io.BufferedReader

    def read_first_line(path: str) -> str:
        hadoop_path = to_path(path)
        stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
        codec = codec_factory.getCodec(hadoop_path)
        with closing(
            to_buffered(
                to_reader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            )
        ) as reader:
            return next(
                filter(str.strip, iter(reader.readLine, None)), ""
            ).removeprefix("\ufeff")

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return list(pool.map(read_first_line, paths))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see a partial write."""
    with closing(create(spark, staging_path(path))) as stream:
        stream.write(text.encode())
    rename(spark, staging_path(path), path)


def staging_path(path: str) -> str:
    """Return a hidden sibling of ``path``. It is deterministic, so a rerun overwrites what a killed run left behind."""
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/.{name}.draft"


def create(spark: SparkSession, path: str) -> JavaObject:
    """Open a staging file for writing, with no checksum file because the pair could not be renamed atomically."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, _hadoop_fs(spark).ChecksumFileSystem
    ):
        fs = fs.getRawFileSystem()
    return fs.create(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting any existing file."""
    hadoop_fs = _hadoop_fs(spark)
    (fs, source_path), target_path = get_fs_and_path(spark, source), hadoop_fs.Path(
        target
    )
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    # Local file systems overwrite on a plain rename. Others require the explicit OVERWRITE option.
    with suppress(Py4JJavaError):
        if fs.rename(source_path, target_path):
            return
    overwrite = _java_array(
        spark, hadoop_fs.Options.Rename, [hadoop_fs.Options.Rename.OVERWRITE]
    )
    hadoop_fs.FileUtil.rename(fs, source_path, target_path, overwrite)


def path_array(spark: SparkSession, paths: Sequence[str]) -> JavaObject:
    """Convert paths to a Java array of Hadoop ``Path``."""
    return _java_array(
        spark, _hadoop_fs(spark).Path, list(map(_hadoop_fs(spark).Path, paths))
    )


def _hadoop_fs(spark: SparkSession) -> JavaObject:
    return spark.sparkContext._jvm.org.apache.hadoop.fs


def _java_array(
    spark: SparkSession, element_type: JavaObject, items: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(element_type, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array
