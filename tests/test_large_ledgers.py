"""Tests that large ledgers increase task count, not task size, with identical results. All payments are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as sf

from tests.builders import make_payment, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import get_executed_plan
from tierwise.jobs import period_review
from tierwise.operators import churn_model, ledger
from tierwise.plans import ledger_sql, quality_sql, runs_sql
from tierwise.plans.catalog import named_queries
from tierwise.sources import partitions, tables


@pytest.fixture
def make_large(spark, monkeypatch):
    """Provide a function that lowers bytes per task so a ledger needs three tasks per core, returning the task count."""

    def reduce_bytes_per_task(data_dir):
        n_tasks = 3 * spark.sparkContext.defaultParallelism
        size_bytes = Path(tables.table_path(data_dir, "payments")).stat().st_size
        monkeypatch.setattr(
            partitions, "FILE_BYTES_PER_TASK", size_bytes // n_tasks + 1
        )
        return n_tasks

    return reduce_bytes_per_task


def count_rows_per_partition(df):
    return [
        count
        for _, count in df.withColumn("task", sf.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]


def test_skewed_account_day_is_repartitioned_then_aggregated(
    spark, tmp_path, make_large
):
    rows = [
        make_payment(payment_id, "busy", "2016-07-01") for payment_id in range(30_000)
    ]
    data_dir = write_tables(tmp_path / "分店 100%", payments=rows + rows[:500])
    n_tasks = make_large(data_dir)
    payments = tables.read_payments(spark, data_dir)
    partition_sizes = count_rows_per_partition(ledger.deduplicate_payments(payments))
    assert (
        len(partition_sizes) == n_tasks
        and max(partition_sizes) < 3 * len(rows) / n_tasks
    )
    assert ledger.subtotals(payments).count() < len(rows) / 20
    assert ledger.daily_totals(payments).select("times", "cents").collect() == [
        (30_000, 150_000_000)
    ]


def test_spend_forecast_is_unchanged_with_more_partitions(
    spark, awkward_dir, make_large
):
    query = named_queries()["next_spend_forecast"]
    expected = query(spark, awkward_dir).collect()
    n_tasks = make_large(awkward_dir)
    result_df = query(spark, awkward_dir)
    assert len(result_df.inputFiles()) > min(n_tasks, len(expected)) / 3
    assert_same_rows(result_df.collect(), expected)


def test_upgrade_propensity_is_unchanged_with_more_partitions(
    spark, awkward_dir, make_large
):
    query = named_queries()["upgrade_propensity"]
    expected = query(spark, awkward_dir).collect()
    n_tasks = make_large(awkward_dir)
    result_df = query(spark, awkward_dir)
    assert len(result_df.inputFiles()) > min(n_tasks, len(expected)) / 3
    assert_same_rows(result_df.collect(), expected)


def test_level_history_reuses_customer_aggregation_partitioning(
    spark, awkward_dir, make_large
):
    n_tasks = make_large(awkward_dir)
    result_df = named_queries()["level_history"](spark, awkward_dir)
    assert (
        re.findall(r"Exchange .*, (\d+)\)", "\n".join(get_executed_plan(result_df)))
        == [str(n_tasks)] * 2
    )
    assert_matches_sql(result_df, ledger_sql.LEVEL_HISTORY, awkward_dir)


def test_period_review_does_not_broadcast_customers(
    spark, awkward_dir, make_large, monkeypatch
):
    joined_dfs = []

    def spy_train(customers, original=churn_model.train):
        joined_dfs.append(customers.filter("role = 'train'"))
        return original(customers)

    def spy_publish_all(outputs, folder, original=period_review.publish_all):
        joined_dfs.append(outputs["spend_forecasts"])
        assert [
            re.findall(r"\w+Join\b", " ".join(get_executed_plan(df)))
            for df in joined_dfs
        ] == [["SortMergeJoin"]] * 2
        return original(outputs, folder)

    monkeypatch.setattr(churn_model, "train", spy_train)
    monkeypatch.setattr(period_review, "publish_all", spy_publish_all)
    make_large(awkward_dir)
    result_df = named_queries()["period_review_job"](spark, awkward_dir)
    assert len(joined_dfs) == 2
    assert_matches_sql(result_df, runs_sql.PERIOD_REVIEW_JOB, awkward_dir)


def test_ledger_is_repartitioned_before_counting_duplicates(
    spark, awkward_dir, make_large
):
    n_tasks = make_large(awkward_dir)
    result_df = named_queries()["ledger_quality_by_day"](spark, awkward_dir)
    first_operator = [
        line
        for line in get_executed_plan(result_df)
        if re.match(r"Exchange|\w+Aggregate", line)
    ][-1]
    assert re.match(
        rf"Exchange hashpartitioning\(payment_id#\w+, {n_tasks}\)", first_operator
    )
    assert_matches_sql(result_df, quality_sql.LEDGER_QUALITY_BY_DAY, awkward_dir)
