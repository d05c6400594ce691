"""Materialize intermediate results so that they are computed once and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tierwise.session import is_local
from tierwise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared checkpoint directory. It is deleted when the application exits."""
    folder = f"{_checkpoint_root(spark).rstrip('/')}/{_unique_name(purpose)}"
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def staged(
    spark: SparkSession, writer: DataFrameWriter, output_dir: str, purpose: str
) -> Iterator[str]:
    """Write intermediate files to a staging directory under ``output_dir``, and delete it when the block exits.

    The directory name is deterministic, so a rerun overwrites what a killed job left behind.
    """
    folder = f"{output_dir}/tierwise_unfinished_{purpose}"
    try:
        writer.mode("overwrite").save(folder)
        yield folder
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_table_name(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table when the block exits."""
    name = _unique_name(purpose)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in a scratch directory and read it back.

    This truncates the lineage like a checkpoint, and later scans benefit from column pruning.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, output_dir: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up when the block exits. Use :func:`staged` if ``output_dir`` is given."""
    spark = rows.sparkSession
    if output_dir:
        with staged(spark, rows.write.format("parquet"), output_dir, purpose) as folder:
            yield spark.read.schema(rows.schema).parquet(folder)
    else:
        with temporary_folder(spark, purpose) as folder:
            yield _write_and_read(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _unique_name(purpose: str) -> str:
    return f"tierwise_{purpose}_{uuid4().hex}"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-"))
    return sc.getCheckpointDir()
