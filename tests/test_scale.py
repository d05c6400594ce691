"""Physical plan checks that ensure queries scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as sf

from tests.plans import get_executed_plan, count_stages
from tierwise.labels import HIGH_VALUE
from tierwise.operators import quality
from tierwise.operators.ranking import cumulative_counts, with_row_index
from tierwise.operators.segments import SegmentModel
from tierwise.plans.catalog import named_queries
from tierwise.sources import tables
from tierwise.sources.uploads import unpack_uploads

# Expected (table scans, shuffles by customer or payment key) for queries that run as a single plan.
PASSES = {
    "rfm_result": (1, 1),
    "quality_report": (1, 1),
    "kpi_report": (1, 1),
    "persona_job": (1, 1),
    "age_histogram": (1, 1),
    "outlier_limit_sweep": (1, 1),
    "quintile_scores": (1, 1),
    "spend_concentration": (1, 1),
    "scale_rfm_features": (1, 1),
    "top_customers_per_level": (1, 1),
    "churn_rule_backtest": (2, 2),
    "score_drift": (2, 2),
    "reconcile_totals_with_payments": (2, 3),
    "rfm_from_payments": (1, 2),
    "level_migration": (1, 2),
    "level_history": (1, 2),
    "payment_rhythm": (1, 1),
    "approx_active_payers": (1, 0),
    "infer_csv_column_types": (1, 0),
}


@pytest.mark.parametrize("name", PASSES)
def test_query_has_expected_scan_and_shuffle_counts(spark, sample_dir, name):
    plan = get_executed_plan(named_queries()[name](spark, sample_dir))
    scans = [line for line in plan if line.startswith("FileScan")]
    shuffles = [
        line
        for line in plan
        if re.match(r"Exchange hashpartitioning\((user_id|customer|payment_id)#", line)
    ]
    assert (len(scans), len(shuffles)) == PASSES[name]
    assert not re.search("remark|memo|channel", "".join(scans))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", "".join(plan))


@pytest.mark.parametrize(
    "name",
    ["rfm_result", "duplicate_customer_audit", "rfm_from_payments", "payment_rhythm"],
)
def test_partial_aggregation_precedes_every_shuffle(spark, sample_dir, name):
    plan = get_executed_plan(named_queries()[name](spark, sample_dir))
    shuffle_inputs = [
        child for line, child in zip(plan, plan[1:]) if line.startswith("Exchange")
    ]
    assert shuffle_inputs and all(
        re.match(r"\w+Aggregate", line) for line in shuffle_inputs
    )


def test_approx_frequent_payers_scans_twice_and_shuffles_only_candidates(
    spark, sample_dir, monkeypatch
):
    df_class, collected_dfs = type(spark.range(0)), []
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "collect",
            lambda df, collect=df_class.collect: collected_dfs.append(df)
            or collect(df),
        )
        result = named_queries()["approx_frequent_payers"](spark, sample_dir)
    plans = [get_executed_plan(df) for df in (*collected_dfs, result)]
    assert [sum(line.startswith("FileScan") for line in plan) for plan in plans] == [
        1,
        1,
    ]
    assert not any(
        line.startswith("Exchange hashpartitioning(user_id") for line in plans[0]
    )
    assert (
        "xxhash64(user_id"
        in [line for line in plans[1] if re.match("Filter|Exchange", line)][-1]
    )


def test_with_outcome_shuffles_full_rows_at_most_once(spark, sample_dir, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    plan = get_executed_plan(
        quality.with_outcome(tables.read_subscribers(spark, sample_dir))
    )
    shuffle_keys = [
        match[1]
        for line in plan
        if (match := re.match(r"Exchange hashpartitioning\((\w+)#", line))
    ]
    assert sorted(shuffle_keys) == ["_row", "_survivor", "user_id"]
    assert ["remark" in line for line in plan if line.startswith("FileScan")] == [
        True,
        True,
        False,
    ]


def test_unpack_uploads_does_not_shuffle(spark, sample_dir, out):
    lines = tables.read_upload_lines(spark, sample_dir)
    assert count_stages(spark, lambda: unpack_uploads(lines, out)) == 1


def test_top_customers_applies_partial_window_group_limit(spark, sample_dir):
    plan = get_executed_plan(
        named_queries()["top_customers_per_level"](spark, sample_dir)
    )
    assert any(
        line.startswith("WindowGroupLimit") and line.endswith("Partial")
        for line in plan
    )


def test_date_filter_is_pushed_down_to_payments_scan(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan_text = "".join(
        get_executed_plan(named_queries()["rfm_from_payments"](spark, sample_dir))
    )
    assert (
        "GreaterThanOrEqual(paid_at,2016-06-01" in plan_text
        and "LessThan(paid_at,2016-07-21" in plan_text
    )


def test_level_and_cluster_filters_do_not_duplicate_expressions(spark, sample_dir):
    scored = named_queries()["rfm_result"](spark, sample_dir)
    segments = SegmentModel.with_stored_centres(scored).segment(scored)
    filtered = segments.where(
        f"customer_value_level = '{HIGH_VALUE}' AND cluster_label = 0"
    )
    assert len("".join(get_executed_plan(filtered))) < 1.5 * len(
        "".join(get_executed_plan(segments))
    )


def test_row_index_is_exact_across_range_partitions_with_many_ties(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 50, id % 101) AS value"
    )
    indexed = sorted(
        with_row_index(df, [sf.desc("value"), sf.asc("id")]).collect(),
        key=lambda r: (-r.value, r.id),
    )
    assert [(row.position, row.n_total) for row in indexed] == [
        (position, 3000) for position in range(3000)
    ]


def test_cumulative_counts_are_exact_across_blocks(spark):
    df = spark.range(2000).selectExpr("double(id * id % 997) - 300.25D AS value")
    values = [row.value for row in df.collect()]
    expected = [
        (value, values.count(value), sum(other < value for other in values), 2000)
        for value in set(values)
    ]
    assert sorted(cumulative_counts(df).collect()) == sorted(expected)
