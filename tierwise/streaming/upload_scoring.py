"""Score customers incrementally as CSV files arrive from the branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import cleaning, scoring
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.schemas import RESULT_COLUMNS, RESULT_SCHEMA
from tierwise.streaming import upload_loading
from tierwise.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    await_all,
    start_upsert_query,
    ensure_checkpoint,
)


def start(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    batch_files: int = MAX_FILES_PER_TRIGGER,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start queries that ingest files via ``upload_loading`` and upsert each customer's latest record into ``scores``.

    The state holds each customer's highest-ranked record, even if it is an outlier or has no date. Such a record emits
    a tombstone that deletes the customer from the table, and prevents lower-ranked records from reinserting them.
    If ``every`` is not set, all available files are loaded before scoring starts.
    """
    checkpoint_dir = ensure_checkpoint(spark, output_dir, "scores", rules)
    load_queries = upload_loading.start(
        spark, inbox, output_dir, batch_files=batch_files, every=every
    )
    if not every:
        await_all(load_queries)
    records_df = upload_loading.stream_records(spark, output_dir, batch_files)
    scored_df = scoring.score(cleaning.get_latest_records(records_df, rules), rules)
    is_eligible = (cleaning.within_limits(rules) & scoring.is_reportable()).eqNullSafe(
        True
    )
    changes_df = scored_df.select(*RESULT_COLUMNS, (~is_eligible).alias("removed"))
    return [
        *load_queries,
        start_upsert_query(
            _get_scores_table(spark, output_dir), changes_df, checkpoint_dir, every
        ),
    ]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the twelve result columns for each customer scored so far."""
    return _get_scores_table(spark, output_dir).read()


def _get_scores_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = f"{RESULT_SCHEMA}, removed boolean"
    return KeyedTable(
        spark, f"{output_dir}/scores", schema, "user_id", tombstone="removed"
    )
