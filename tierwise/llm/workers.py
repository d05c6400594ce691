"""Helpers for running this package's Python code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import tierwise
from tierwise.sources import files
from tierwise.sources.scratch import create_scratch_folder

RowFunction = Callable[[Iterator[dict]], Iterable[dict]]

_CHUNK_LENGTH = 1 << 18
_CHUNK_ROWS = 512

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or array column in small chunks.

    Values are never split across chunks, and ``func`` must return one result per value.
    """
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch):
                yield pa.array(func(chunk), arrow_type)

    return sf.arrow_udf(apply_in_chunks, spark_type)


def make_text_udf(
    func: Callable[[list[str]], pa.Array | list], return_type: str
) -> Callable[[Column], Column]:
    """Like :func:`make_batched_udf`, but ``func`` receives a list of strings. Nulls are passed as empty strings."""
    return make_batched_udf(
        lambda chunk: func(chunk.fill_null("").to_pylist()), return_type
    )


def map_rows(
    df: DataFrame, func: RowFunction, schema: str, batch_size: int = _CHUNK_ROWS
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dicts, emitting batches of up to ``batch_size`` rows."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _CHUNK_ROWS)
            for batch in batches
            for i in range(0, len(batch), _CHUNK_ROWS)
        )
        results = enumerate(
            func(row for batch_slice in slices for row in batch_slice.to_pylist())
        )
        for _, chunk in groupby(
            results, lambda indexed_row: indexed_row[0] // batch_size
        ):
            yield pa.RecordBatch.from_pylist([row for _, row in chunk], arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(df: DataFrame, key: str, func: RowFunction, schema: str) -> DataFrame:
    """Stream each ``key`` group through ``func``. Unlike ``applyInArrow``, this batches small groups together."""

    def apply_per_group(partition: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(partition, itemgetter(key)):
            yield from func(group)

    return map_rows(
        df.repartition(key).sortWithinPartitions(key), apply_per_group, schema
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors. Skipped if imported from a zip, which ``--py-files`` already ships."""
    package_dir = Path(tierwise.__file__).parent
    with _ship_lock:
        if package_dir.is_dir() and spark.sparkContext not in _contexts_with_library:
            path = files.qualify_path(
                spark,
                f"{create_scratch_folder(spark, 'library')}/tierwise_for_workers.zip",
            )
            with closing(files.create(spark, path)) as stream:
                stream.write(_zip_package(package_dir))
            spark.sparkContext.addPyFile(path)
            _contexts_with_library.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy() + 1) // _CHUNK_LENGTH
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]
