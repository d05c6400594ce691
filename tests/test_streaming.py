"""Tests for streaming jobs with out-of-order data, duplicates across batches and reprocessed batches."""

import os
from datetime import date
from math import dist
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_df, make_payment, record, update, write_csv
from tests.comparison import assert_matches_sql, run_sql
from tierwise.config import DEFAULT_RULES
from tierwise.labels import CLUSTER_NAMES_BY_NUMBER, HIGH_VALUE, ORDINARY_VALUE
from tierwise.operators.scaling import RfmScaler
from tierwise.operators.segments import STORED_CENTRES, SegmentModel
from tierwise.plans import inputs, streams, streams_sql
from tierwise.sources import tables
from tierwise.sources.literals import literal_table
from tierwise.streaming import (
    cluster_assignment,
    cluster_learning,
    daily_spend,
    lapse_alerts,
    level_counts,
    payment_totals,
    upload_loading,
    upload_quality,
    upload_scoring,
)
from tierwise.streaming.runner import (
    await_all,
    start_foreach_batch,
    replay_deliveries,
    create_file_stream_reader,
)

FEED_RULES = inputs.rules_for_feeds()


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash after a batch's writes, forcing it to rerun."""
    for commit_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            (int(path.name) for path in commit_dir.glob("[0-9]*")), default=None
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


def replay_out_of_order(feed, output_dir, start):
    def restart_after_crash(stream):
        delete_last_commits(output_dir)
        return start(stream)

    arrow_table = feed.toArrow()
    batches = [
        arrow_table.take(list(range(offset, len(arrow_table), 3)))
        for offset in range(3)
    ]
    replay_deliveries(
        [feed.sparkSession.createDataFrame(batch, feed.schema) for batch in batches],
        restart_after_crash,
    )


def test_upload_quality_handles_out_of_order_replay(spark, awkward_dir, out):
    replay_out_of_order(
        tables.read_upload_lines(spark, awkward_dir),
        out,
        lambda df: upload_quality.start(df, out),
    )
    assert_matches_sql(
        upload_quality.read(spark, out), streams_sql.STREAM_QUALITY_COUNTS, awkward_dir
    )


def test_level_counts_handle_out_of_order_replay(spark, awkward_dir, out):
    subscribers = tables.read_subscribers(spark, awkward_dir)
    updates = tables.read_updates(spark, awkward_dir)
    replay_out_of_order(
        updates, out, lambda df: level_counts.start(df, subscribers, out, FEED_RULES)
    )
    assert_matches_sql(
        level_counts.read(spark, out), streams_sql.STREAM_LEVEL_COUNTS, awkward_dir
    )


def test_cluster_assignment_handles_out_of_order_replay(spark, awkward_dir, out):
    model = SegmentModel.with_stored_centres(
        inputs.dated_subscribers(spark, awkward_dir)
    )
    updates = tables.read_updates(spark, awkward_dir)
    replay_out_of_order(
        updates, out, lambda df: cluster_assignment.start(df, model, out)
    )
    assert_matches_sql(
        cluster_assignment.read(spark, out),
        streams_sql.STREAM_CLUSTER_ASSIGNMENT,
        awkward_dir,
    )


def test_payment_totals_handle_out_of_order_replay(spark, awkward_dir, out):
    payments = tables.read_payments(spark, awkward_dir)
    replay_out_of_order(
        payments, out, lambda df: payment_totals.start(df, out, FEED_RULES)
    )
    assert_matches_sql(
        payment_totals.read(spark, out),
        streams_sql.STREAM_RFM_FROM_PAYMENTS,
        awkward_dir,
    )


def test_daily_spend_handles_out_of_order_replay(spark, awkward_dir, out):
    scored = inputs.scored_subscribers(spark, awkward_dir)
    payments = tables.read_payments(spark, awkward_dir)
    replay_out_of_order(payments, out, lambda df: daily_spend.start(df, scored, out))
    totals = daily_spend.read(spark, out)
    late_rows = spark.read.parquet(f"{out}/late_payments").collect()
    assert_matches_sql(totals, streams_sql.STREAM_DAILY_SPEND_BY_LEVEL, awkward_dir)
    assert (
        len(late_rows)
        == len({row.payment_id for row in late_rows})
        == sum(row.n_late for row in totals.collect())
    )


def test_lapse_alerts_handle_out_of_order_replay(spark, awkward_dir, out):
    replay_out_of_order(
        tables.read_payments(spark, awkward_dir),
        out,
        lambda df: lapse_alerts.start(df, out),
    )
    assert_matches_sql(
        lapse_alerts.read(spark, out, FEED_RULES.end_date),
        streams_sql.STREAM_LAPSE_ALERTS,
        awkward_dir,
    )


def test_new_files_insert_update_and_delete_customers(spark, tmp_path, out):
    # Each case pairs a synthetic file's lines with the expected recency per customer after loading it.
    cases = [
        (
            ["a,1,20,2016/7/1,10,1,", "b,1,20,2016/7/1,10,1,", "broken"],
            {"a": 19, "b": 19},
        ),
        (
            [
                "a,1,20,2016/7/10,10,1,",
                "b,1,20,2016/7/10,10,100,",
                "c,1,20,2016/7/20,10,1,",
            ],
            {"a": 10, "c": 0},
        ),
        (
            [
                "a,1,20,2016/7/5,10,1,",
                "b,1,20,2016/7/5,10,1,",
                "c,1,20,2016/7/21,10,1,",
            ],
            {"a": 10},
        ),
    ]
    for i, (lines, expected) in enumerate(cases):
        write_csv(tmp_path / "inbox" / f"{i}.csv", *lines)
        delete_last_commits(out)
        await_all(upload_scoring.start(spark, str(tmp_path / "inbox"), out))
        assert (
            dict(upload_scoring.read(spark, out).select("user_id", "R").collect())
            == expected
        )
    assert spark.read.parquet(f"{out}/malformed_lines").drop("batch").collect() == [
        ("0.csv", "broken", "field_count")
    ]


def test_level_counts_are_published_after_every_batch(spark, tmp_path, out):
    subscribers = make_df(spark, "subscribers", [record("a")])
    cases = [
        (update(1, "2016-07-21", user_id="b"), {ORDINARY_VALUE: 2}),
        (
            update(2, "2016-07-30", pay_num=3000, pay_times=12),
            {ORDINARY_VALUE: 1, HIGH_VALUE: 1},
        ),
        (update(3, "2016-07-31", closed=True), {ORDINARY_VALUE: 1}),
        (update(4, "2016-07-22", logged_at="2016-08-02"), {ORDINARY_VALUE: 1}),
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = spark.readStream.schema(
        make_df(spark, "subscriber_updates", []).schema
    ).parquet(str(input_dir))
    (query,) = level_counts.start(
        stream, subscribers, out, FEED_RULES, every="100 milliseconds"
    )
    try:
        for version, (change, expected) in enumerate(cases, start=1):
            make_df(spark, "subscriber_updates", [change]).coalesce(1).write.mode(
                "append"
            ).parquet(str(input_dir))
            while not Path(
                out, f"level_counts/snapshots/{version}/_COMMITTED"
            ).exists():
                query.processAllAvailable()
            rows = level_counts.read(spark, out).collect()
            assert (
                len(rows) == 4
                and {row.customer_value_level: row.users for row in rows if row.users}
                == expected
            )
    finally:
        query.stop()


def test_late_payments_update_then_retract_lapse_alert(spark, tmp_path, out):
    lapse = ("a", date(2016, 6, 1), date(2016, 7, 2))
    cases = [
        ("2016-06-01", [(*lapse, None)]),
        ("2016-07-03", [(*lapse, date(2016, 7, 3))]),
        ("2016-07-02", []),
    ]
    input_dir = str(tmp_path / "inbox")
    for i, (day, expected) in enumerate(cases):
        batch_df = make_df(spark, "payments", [make_payment(i, "a", day)])
        batch_df.write.mode("append").parquet(input_dir)
        await_all(
            lapse_alerts.start(
                spark.readStream.schema(batch_df.schema).parquet(input_dir), out
            )
        )
        assert lapse_alerts.read(spark, out, date(2016, 7, 31)).collect() == expected
        assert lapse_alerts.read(spark, out, date(2016, 7, 1)).isEmpty()


def test_centres_move_to_time_decayed_weighted_mean(spark, out):
    model = SegmentModel(
        RfmScaler((0, 0, 0), (100, 100, 1000)), STORED_CENTRES, CLUSTER_NAMES_BY_NUMBER
    )
    customers = literal_table(
        spark, [(10, 1.0, 1.0)] * 8 + [(70, 1.0, 1.0)] * 4, "R int, F double, M double"
    )
    on_time = update(
        1, "2016-07-30", last_pay_time="2016/7/30", pay_num=40, pay_times=4
    )
    late = update(
        2,
        "2016-07-25",
        logged_at="2016-08-01",
        last_pay_time="2016/7/15",
        pay_num=20,
        pay_times=2,
    )

    def start(stream):
        delete_last_commits(out)
        return cluster_learning.start(stream, model, customers, out, half_life_days=5)

    replay_deliveries(
        [
            make_df(spark, "subscriber_updates", rows)
            for rows in ([on_time], [on_time, late], [])
        ],
        start,
    )
    rows = sorted(cluster_learning.read(spark, out).collect())
    new_centre = np.average(
        [STORED_CENTRES[2], (0, 0.02, 0.02), (0.1, 0.01, 0.01)],
        axis=0,
        weights=[8 / 4, 1, 1 / 2],
    )
    expected = np.array([*STORED_CENTRES[:2], new_centre, STORED_CENTRES[3]])
    assert np.array([row[2:5] for row in rows]) == pytest.approx(expected)
    assert [(row.weight, row.n_updates) for row in rows] == [
        (0, 0),
        (0, 0),
        (3.5, 2),
        (1, 0),
    ]


def test_learned_centres_reduce_cost_and_preserve_cluster_identity(spark, sample_dir):
    rows = sorted(streams.stream_cluster_learning(spark, sample_dir).collect())
    learned = [row[2:5] for row in rows]
    scaler = RfmScaler.fit(inputs.dated_subscribers(spark, sample_dir))
    points = [
        scaler.point(row[2:5])
        for row in run_sql(streams_sql.STREAM_CLUSTER_ASSIGNMENT, sample_dir)
    ]

    def cost(centres):
        return sum(
            min(dist(point, centre) for centre in centres) ** 2 for point in points
        )

    assert sum(row.n_updates for row in rows) == len(points)
    assert cost(learned) < cost(STORED_CENTRES)
    assert [row.drift for row in rows] == [
        min(dist(centre, old) for old in STORED_CENTRES) for centre in learned
    ]


def test_duplicate_payment_does_not_update_stored_totals(spark, tmp_path, out):
    input_dir = str(tmp_path / "inbox")
    first_batch = [make_payment(i, f"u{i}", "2016-07-01") for i in range(200)]
    for rows in (first_batch, [first_batch[0], make_payment(200, "u1", "2016-07-02")]):
        batch_df = make_df(spark, "payments", rows)
        batch_df.write.mode("append").parquet(input_dir)
        (query,) = payment_totals.start(
            create_file_stream_reader(spark).schema(batch_df.schema).parquet(input_dir),
            out,
        )
        query.awaitTermination()
    assert [
        operator["numRowsUpdated"] for operator in query.lastProgress["stateOperators"]
    ] == [1, 1]
    assert spark.read.parquet(f"{out}/payment_totals/changes/1").select(
        "user_id", "pay_times"
    ).collect() == [("u1", 2)]


def test_uploads_load_with_per_file_headers_regardless_of_mtime(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    write_csv(
        input_dir / "six[1].csv",
        "a,1,20,2016/7/1,80,2",
        header="user_id,gender,age,last_pay_time,pay_num,pay_times",
    )
    write_csv(
        input_dir / "no age.csv",
        "x,1,2016/7/1,80,2",
        header="user_id,gender,last_pay_time,pay_num,pay_times",
    )
    await_all(upload_scoring.start(spark, str(input_dir), out))
    write_csv(
        input_dir / "old.csv",
        "2,80,2016/7/1,20,1,b",
        header="pay_times,pay_num,last_pay_time,age,gender,user_id",
    )
    os.utime(input_dir / "old.csv", (0, 0))
    await_all(upload_scoring.start(spark, str(input_dir), out))
    assert sorted(
        upload_scoring.read(spark, out).select("user_id", "F", "M").collect()
    ) == [("a", 1, 40), ("b", 1, 40)]
    assert sorted(upload_loading.read(spark, out).collect()) == [
        ("no age.csv", "age", 0, 0, 0, 0),
        ("old.csv", None, 1, 1, 80, 2),
        ("six[1].csv", None, 1, 1, 80, 2),
    ]


@pytest.mark.parametrize("job", ["levels", "totals", "scores"])
def test_restart_with_different_end_date_raises(spark, tmp_path, out, job):
    def read_stream(table_name):
        return (
            create_file_stream_reader(spark)
            .schema(make_df(spark, table_name, []).schema)
            .parquet(input_dir)
        )

    (tmp_path / "inbox").mkdir()
    input_dir = str(tmp_path / "inbox")
    subscribers = make_df(spark, "subscribers", [record()])
    start = {
        "levels": lambda rules: level_counts.start(
            read_stream("subscriber_updates"), subscribers, out, rules
        ),
        "totals": lambda rules: payment_totals.start(
            read_stream("payments"), out, rules
        ),
        "scores": lambda rules: upload_scoring.start(spark, input_dir, out, rules),
    }[job]
    await_all(start(DEFAULT_RULES))
    with pytest.raises(ValueError, match="built under other settings"):
        start(FEED_RULES)


def test_await_all_stops_other_queries_and_raises_on_failure(spark, out):
    def fail(batch_df, batch_id):
        raise OSError("the disk is full")

    rate_stream = spark.readStream.format("rate").load()
    healthy_query = start_foreach_batch(
        rate_stream, lambda batch_df, batch_id: None, f"{out}/healthy", "1 second"
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_all(
            [
                healthy_query,
                start_foreach_batch(rate_stream, fail, f"{out}/failing", "1 second"),
            ]
        )
    assert not healthy_query.isActive
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
