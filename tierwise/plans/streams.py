"""Run the streaming jobs by replaying the stored feeds.

Each feed is split into a few batches. The job stops after each batch and restarts from its checkpoint for the next,
as a scheduled job would. Each query returns the job's final stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators.segments import SegmentModel
from tierwise.plans.inputs import dated_subscribers, rules_for_feeds, scored_subscribers
from tierwise.sources import tables
from tierwise.sources.feeds import split_by_arrival
from tierwise.sources.scratch import (
    materialized,
    create_scratch_folder,
    temporary_folder,
)
from tierwise.sources.uploads import unpack_uploads
from tierwise.streaming import (
    cluster_assignment,
    cluster_learning,
    daily_spend,
    lapse_alerts,
    level_counts,
    payment_totals,
    upload_quality,
    upload_scoring,
)
from tierwise.streaming.runner import await_all, replay_deliveries


def stream_csv_scoring(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Score customers as branch files arrive, maintaining a table based on each customer's latest record."""
    output_dir = create_scratch_folder(spark, "upload_scoring")
    with temporary_folder(spark, "inbox") as input_dir:
        # The archive has no arrival timestamps, so files are replayed in an arbitrary order.
        for batch_df in _split_into_batches(
            tables.read_upload_lines(spark, data_dir), 3, "crc32(file_name)"
        ):
            unpack_uploads(batch_df, input_dir)
            await_all(upload_scoring.start(spark, input_dir, output_dir, rules))
    return upload_scoring.read(spark, output_dir)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per file as lines arrive, and flag files with too many malformed lines."""
    output_dir = create_scratch_folder(spark, "upload_quality")
    batches = _split_into_batches(
        tables.read_upload_lines(spark, data_dir), arrival="line_no"
    )
    replay_deliveries(batches, lambda lines: upload_quality.start(lines, output_dir))
    return upload_quality.read(spark, output_dir)


def stream_level_counts(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Maintain customer counts and spend per value level as accounts are added, updated and closed."""
    output_dir = create_scratch_folder(spark, "level_counts")
    subscribers = tables.read_subscribers(spark, data_dir)
    batches = _split_into_batches(tables.read_updates(spark, data_dir))
    replay_deliveries(
        batches,
        lambda updates: level_counts.start(
            updates, subscribers, output_dir, rules_for_feeds(rules)
        ),
    )
    return level_counts.read(spark, output_dir)


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Assign each incoming customer record to the nearest stored centre, using scaling fitted on warehouse data."""
    output_dir = create_scratch_folder(spark, "cluster_assignment")
    model = SegmentModel.with_stored_centres(dated_subscribers(spark, data_dir, rules))
    batches = _split_into_batches(tables.read_updates(spark, data_dir))
    replay_deliveries(
        batches,
        lambda updates: cluster_assignment.start(updates, model, output_dir, rules),
    )
    return cluster_assignment.read(spark, output_dir)


def stream_cluster_learning(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Update the four stored centres from the customer update stream, decaying the weight of older records."""
    output_dir = create_scratch_folder(spark, "cluster_learning")
    batches = _split_into_batches(tables.read_updates(spark, data_dir), 3)
    with materialized(
        dated_subscribers(spark, data_dir, rules).select("R", "F", "M"), "metrics"
    ) as customers:
        model = SegmentModel.with_stored_centres(customers)
        replay_deliveries(
            batches,
            lambda updates: cluster_learning.start(
                updates, model, customers, output_dir, rules
            ),
        )
    return cluster_learning.read(spark, output_dir)


def stream_rfm_from_payments(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Maintain each customer's running payment totals and value level from the payment stream."""
    output_dir = create_scratch_folder(spark, "payment_totals")
    batches = _split_into_batches(tables.read_payments(spark, data_dir), 3)
    replay_deliveries(
        batches,
        lambda payments: payment_totals.start(
            payments, output_dir, rules_for_feeds(rules)
        ),
    )
    return payment_totals.read(spark, output_dir)


def stream_daily_spend_by_level(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Aggregate payments by day and customer value level, excluding very late arrivals from finalized totals."""
    output_dir = create_scratch_folder(spark, "daily_spend")
    scored = scored_subscribers(spark, data_dir, rules)
    batches = _split_into_batches(tables.read_payments(spark, data_dir))
    replay_deliveries(
        batches, lambda payments: daily_spend.start(payments, scored, output_dir)
    )
    return daily_spend.read(spark, output_dir)


def stream_lapse_alerts(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Emit an alert when a customer goes more than 30 days without paying, and record when they pay again."""
    output_dir = create_scratch_folder(spark, "lapse_alerts")
    batches = _split_into_batches(tables.read_payments(spark, data_dir))
    replay_deliveries(
        batches, lambda payments: lapse_alerts.start(payments, output_dir)
    )
    return lapse_alerts.read(spark, output_dir, rules_for_feeds(rules).end_date)


def _split_into_batches(
    feed: DataFrame, num_batches: int = 2, arrival: str = "logged_at"
) -> list[DataFrame]:
    return [batch.rows for batch in split_by_arrival(feed, num_batches, arrival)] or [
        feed
    ]
