"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from tests.builders import make_df, make_payment
from tests.comparison import run_sql
from tierwise.operators import sketches
from tierwise.plans import ledger, scores
from tierwise.plans.inputs_sql import PAID, SUBSCRIBERS


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for level, *values in run_sql(
        f"WITH {SUBSCRIBERS} SELECT customer_value_level, R, F, M FROM result", data_dir
    ):
        for metric, value in zip("RFM", values):
            groups[level, metric].append(value)
            groups["all", metric].append(value)

    rows = scores.approx_rfm_quantiles(spark, data_dir).collect()
    percentiles = (20, 40, 50, 60, 80, 99)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, percentile) for key in groups for percentile in percentiles
    )
    for level, metric, percentile, n_users, value in rows:
        values = sorted(groups[level, metric])
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * n_users + 1
        assert n_users == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_users * percentile / 100 <= max_rank + tolerance
        )


def test_approx_active_payers_are_within_five_percent(spark, data_dir):
    payers_by_day = defaultdict(set)
    for day, user_id in run_sql(f"WITH {PAID} SELECT day, user_id FROM paid", data_dir):
        payers_by_day[day].add(user_id)

    rows = ledger.approx_active_payers(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 92 * 4
    for day, recency, estimate in rows:
        exact_count = len(
            set().union(
                *[
                    payers_by_day[day - timedelta(offset)]
                    for offset in range(recency + 1)
                ]
            )
        )
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 3)


def test_frequent_payers_count_each_payment_once(spark, data_dir):
    exact_counts = Counter(
        user_id
        for (user_id,) in run_sql(f"WITH {PAID} SELECT user_id FROM paid", data_dir)
    )
    assert_frequent_items_match(
        ledger.approx_frequent_payers(spark, data_dir), exact_counts
    )


def test_finds_frequent_payers_when_cardinality_exceeds_sketch_capacity(
    spark, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    payer = "CASE WHEN id < 401 THEN 'just above' WHEN id < 600 THEN 'below half' WHEN id < 130000 THEN 'walk-in' END"
    payments = spark.range(400_000).selectExpr(
        "id AS payment_id",
        f"coalesce({payer}, string(id)) AS user_id",
        "TIMESTAMP_NTZ '2016-07-01' AS paid_at",
        "1 AS amount",
    )
    exact_counts = Counter(dict(payments.groupBy("user_id").count().collect()))
    assert_frequent_items_match(sketches.frequent_payers(payments), exact_counts)


def test_finds_frequent_payers_when_most_payments_are_duplicates(spark):
    payments = [make_payment(1, "copied", "2016-07-01")] * 500 + [
        make_payment(-64, "single", "2016-07-01")
    ]
    result_df = sketches.frequent_payers(make_df(spark, "payments", payments))
    assert sorted(result_df.collect()) == [("copied", 1, 2), ("single", 1, 2)]


def assert_frequent_items_match(result_df, exact_counts):
    total = exact_counts.total()
    expected = [
        (user_id, count, total)
        for user_id, count in exact_counts.items()
        if count > 0.001 * total
    ]
    assert sorted(result_df.collect()) == sorted(expected)
