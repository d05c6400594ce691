"""Helpers for running streaming queries and replaying historical data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tierwise.session import is_local, session_defaults
from tierwise.sources import files
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.scratch import temporary_folder

MAX_FILES_PER_TRIGGER = 10_000

# Spark skips files older than the newest by maxFileAge (default: one week). About 27,000 years effectively disables this.
_MAX_FILE_AGE = "10000000d"

# State grows with the data, so keep it on executor disks in RocksDB, with changelog checkpointing.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, batch_files: int | None = MAX_FILES_PER_TRIGGER
) -> DataStreamReader:
    """Create a recursive stream reader for files of any age, limited to ``batch_files`` files per micro-batch."""
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    return reader.option("maxFilesPerTrigger", batch_files) if batch_files else reader


def ensure_checkpoint(
    spark: SparkSession, output_dir: str, job_name: str, *settings: object
) -> str:
    """Return a job's checkpoint path. Save ``settings`` on the first run and raise ``ValueError`` if they later differ."""
    checkpoint_dir = f"{output_dir}/checkpoints/{job_name}"
    requested_settings = "\n".join(map(repr, settings))
    settings_path = f"{checkpoint_dir}.settings"
    if not files.exists(spark, settings_path):
        files.write_text(spark, settings_path, requested_settings)
    elif (
        saved_settings := files.read_text(spark, settings_path)
    ) != requested_settings:
        raise ValueError(
            f"{output_dir} was built under other settings. Resume with those, or rebuild in a new folder.\n"
            f"Built under: {saved_settings}\nAsked for:   {requested_settings}"
        )
    return checkpoint_dir


def start_query(
    writer: DataStreamWriter,
    spark: SparkSession,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a query. Without a ``trigger_interval``, it processes the available data and stops.

    The query keeps its own copy of the session configuration it starts with.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    conf = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and in local mode more than one per core only adds overhead.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_defaults(spark, conf):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``process_batch`` at least once."""
    return start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        stream_df.sparkSession,
        checkpoint_dir,
        trigger_interval,
    )


def start_upsert_query(
    table: KeyedTable,
    aggregated_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation into ``table`` on each micro-batch."""
    return start_foreach_batch(
        aggregated_df,
        lambda batch_df, batch_id: table.merge(batch_id, batch_df),
        checkpoint_dir,
        trigger_interval,
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def replay_deliveries(
    deliveries: Sequence[DataFrame],
    start_job: Callable[[DataFrame], Iterable[StreamingQuery]],
) -> None:
    """Replay deliveries through a temporary file source. The job stops after each delivery and resumes for the next."""
    spark = deliveries[0].sparkSession
    with temporary_folder(spark, "inbox") as input_dir:
        for delivery_df in deliveries:
            delivery_df.write.mode("append").parquet(input_dir)
            await_all(
                start_job(
                    create_file_stream_reader(spark)
                    .schema(delivery_df.schema)
                    .parquet(input_dir)
                )
            )
