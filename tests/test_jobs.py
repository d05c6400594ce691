"""Tests for batch job outputs, including after reruns, interruptions and failures. All data is synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql import functions as sf

from tests.builders import make_df, make_payment, record, update, upload, write_csv
from tests.comparison import assert_matches_sql, assert_same_rows
from tierwise.config import DEFAULT_RULES
from tierwise.jobs import (
    backfill,
    campaigns,
    customer_table,
    full_run,
    loading,
    quarantine,
    reporting,
    segmentation,
)
from tierwise.labels import HIGH_VALUE, LOW_VALUE, ORDINARY_VALUE
from tierwise.operators import scoring
from tierwise.operators.segments import SegmentModel
from tierwise.operators.updates import get_latest_updates
from tierwise.plans import updates_sql
from tierwise.sources import files, joining, tables
from tierwise.sources.export import read_export
from tierwise.sources.scratch import create_scratch_folder, temporary_table_name

LINES = (
    "a,1,20,2016/7/20,3000,12,",
    "a,1,20,2016/6/1,10,1,",
    "b,2,30,2016/7/1,40,1,",
    "c,2,70,2016/5/1,60,2,",
    "later,1,20,2016/7/25,10,1,",
    "undated,1,20,n/a,10,1,",
    "outlier,1,20,2016/7/1,10,100,",
    ",1,20,2016/7/1,10,1,",
    "broken,1",
)
EXPECTED_STAGE_COUNTS = dict(
    lines=9, loaded=8, valid=7, unique=6, clean=5, clustered=4, exported=3, reported=3
)


@pytest.fixture
def uploads(tmp_path):
    write_csv(tmp_path / "uploads" / "full.csv", *LINES)
    write_csv(tmp_path / "uploads" / "bare.csv")
    return str(tmp_path / "uploads")


@pytest.fixture
def table(spark):
    with temporary_table_name(spark, "test") as name:
        yield name


def ids(spark, path):
    return sorted(row.user_id for row in spark.read.parquet(path).collect())


def score_records(spark, *records):
    return scoring.rfm_result(make_df(spark, "subscribers", list(records)))


def test_load_uploads_is_idempotent(spark, uploads, table, out):
    for _ in range(2):
        report = loading.load_uploads(spark, uploads, table, out)
        assert sorted(report.collect()) == [
            ("bare.csv", 0, 0, 0),
            ("full.csv", 9, 1, 8),
        ]
        assert spark.table(table).count() == 8
        assert spark.read.parquet(f"{out}/malformed_lines").collect() == [
            ("full.csv", "broken,1", "field_count")
        ]


def test_segment_files_writes_export_quality_report_and_model(spark, uploads, out):
    write_csv(
        Path(uploads, "long.csv"), "valid but for one more field,1,20,2016/7/1,10,1,,"
    )
    run = segmentation.segment_files(spark, uploads, out)
    export_df = read_export(spark, run.export_path)
    assert run.funnel.n_malformed == 2
    assert sorted(row.user_id for row in export_df.collect()) == ["a", "b", "c"]
    assert spark.read.parquet(f"{out}/quality_report").collect() == [
        (8, 1, 0, 0, 0, 5, 3, 62.5, 2, 40.0, 3)
    ]
    model = SegmentModel.load(spark, f"{out}/segment_model")
    assert (len(model.centres), model.scaling.lows[0]) == (4, -5)
    assert_same_rows(
        model.segment(export_df.drop("cluster_label", "cluster_cn_label")).collect(),
        export_df.collect(),
    )


def test_rerun_cleans_up_temp_folders_from_killed_run(
    spark, uploads, out, tmp_path, monkeypatch
):
    def list_scratch_paths():
        return files.glob(spark, f"{scratch_root}/*")

    def simulate_kill(*_):
        """Snapshot the output folder as if the job were killed just before merging part files, then abort."""
        assert list_scratch_paths() == before
        copytree(out, tmp_path / "killed")
        raise KeyboardInterrupt

    scratch_root = create_scratch_folder(spark, "test").rpartition("/")[0]
    before = list_scratch_paths()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(joining, "_copy_in_tasks", simulate_kill)
        segmentation.segment_files(spark, uploads, out)
    assert len(list(tmp_path.glob("killed/*unfinished*"))) == 2
    segmentation.segment_files(spark, uploads, str(tmp_path / "killed"))
    outputs = {path.name for path in (tmp_path / "killed").iterdir()}
    assert (
        outputs == {"customer_segments.csv", "quality_report", "segment_model"}
        and list_scratch_paths() == before
    )


def test_report_overwrites_all_outputs(spark, uploads, out):
    for rules in (DEFAULT_RULES.extended_to(date(2016, 7, 31)), DEFAULT_RULES):
        export_path = segmentation.segment_files(spark, uploads, out, rules).export_path
        reporting.report_segments(spark, export_path, f"{out}/report")
    outputs = {
        path.name: spark.read.parquet(str(path)).toPandas()
        for path in Path(out, "report").glob("[!.]*")
    }
    assert len(outputs) == 10
    assert list(outputs["preview"].user_id) == ["a", "b", "c"]
    assert list(outputs["level_spend"].avg_m) == [1500, 60, 20]
    assert {chart.users.sum() for chart in outputs.values() if "users" in chart} == {3}


def test_segment_table_accepts_numeric_ids_and_date_type_and_overwrites_output(
    spark, table
):
    with temporary_table_name(spark, "test") as source_table:
        for user_ids in (["1", "2"], ["3"]):
            records = make_df(spark, "subscribers", list(map(record, user_ids)))
            casts = {
                "user_id": records.user_id.cast("int"),
                "last_pay_time": sf.to_date("last_pay_time", "yyyy/M/d"),
            }
            records.withColumns(casts).write.mode("overwrite").saveAsTable(source_table)
            segmentation.segment_table(spark, source_table, table)
            assert sorted(spark.table(table).select("user_id", "R").collect()) == [
                (uid, 10) for uid in user_ids
            ]


def test_segment_table_reports_missing_columns_and_writes_nothing(spark, table):
    make_df(spark, "subscribers", [record()]).drop(
        "age", "pay_num"
    ).createOrReplaceTempView("incomplete")
    with pytest.raises(ValueError, match="age, pay_num"):
        segmentation.segment_table(spark, "incomplete", table)
    assert not spark.catalog.tableExists(table)


def test_failed_full_run_resumes_and_skips_completed_jobs(
    spark, uploads, table, out, monkeypatch
):
    def fail(*_, **__):
        raise OSError("the cluster went down")

    pipeline = full_run.FullRun(spark, uploads, table, out)
    assert dict(pipeline.run(stop_after="load").collect()) == dict(lines=9, loaded=8)
    spark.sql(f"DROP TABLE {table}")

    monkeypatch.setattr(full_run, "load_uploads", fail)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_run, "report_segments", fail)
        pipeline.run()

    monkeypatch.setattr(full_run, "segment_records", fail)
    assert pipeline.run().collect() == list(EXPECTED_STAGE_COUNTS.items())


def test_full_run_restarts_on_config_change_or_on_request(spark, uploads, table, out):
    pipeline = full_run.FullRun(spark, uploads, table, out)
    pipeline.run(stop_after="load")
    write_csv(Path(uploads, "more.csv"), "d,1,20,2016/7/1,10,1,")
    assert dict(pipeline.run(stop_after="load", restart=True).collect()) == dict(
        lines=10, loaded=9
    )

    write_csv(Path(uploads, "more.csv"))
    reconfigured_pipeline = replace(
        pipeline, rules=DEFAULT_RULES.extended_to(date(2016, 7, 31)), single_file=False
    )
    assert dict(reconfigured_pipeline.run().collect()) == EXPECTED_STAGE_COUNTS | dict(
        exported=4, reported=4
    )


def test_quarantine_stores_rejected_rows_with_reason(spark, out):
    records = [
        record(remark="x"),
        record(remark="x"),
        record("b", age=9, remark="child"),
        record("c", "n/a"),
    ]
    quarantine.quarantine_records(make_df(spark, "subscribers", records), out)
    removed_df = spark.read.parquet(f"{out}/removed_records").select(
        "user_id", "remark", "outcome"
    )
    assert sorted(removed_df.collect()) == [
        ("a", "x", "duplicate"),
        ("b", "child", "bad_age"),
        ("c", None, "undated"),
    ]

    quarantine.quarantine_lines(
        make_df(spark, "subscriber_csv", upload("a.csv", *LINES)), out
    )
    assert spark.read.parquet(f"{out}/malformed_lines").collect() == [
        ("a.csv", 10, "broken,1", "field_count")
    ]


def test_publish_churn_warnings_overwrites_previous_output(spark, out):
    campaigns.publish_churn_warnings(
        score_records(spark, record("earlier", "2016/3/1")), out
    )
    customers = [
        record("silent", "2016/5/20"),
        record("rare", "2016/6/19", pay_times=1),
        record("busy", "2016/5/21"),
    ]
    campaigns.publish_churn_warnings(score_records(spark, *customers), out)
    assert ids(spark, f"{out}/churn_warnings") == ["rare", "silent"]


def test_publish_value_trends_overwrites_previous_outputs(spark, out):
    payments = make_df(
        spark, "payments", [make_payment(1, "fading", "2016-06-20 23:59:59")]
    )
    campaigns.publish_value_trends(
        score_records(spark, record("top", "2016/7/20", 3000, 12)), payments, out
    )
    assert (
        ids(spark, f"{out}/golden_customers"),
        ids(spark, f"{out}/declining_customers"),
    ) == (["top"], [])
    campaigns.publish_value_trends(
        score_records(spark, record("fading")), payments, out
    )
    assert (
        ids(spark, f"{out}/golden_customers"),
        ids(spark, f"{out}/declining_customers"),
    ) == ([], ["fading"])


def test_backfill_overwrites_only_requested_dates_even_with_empty_results(spark, out):
    april = date(2016, 4, 20)
    june = date(2016, 6, 20)
    july = date(2016, 7, 20)
    initial_df = make_df(
        spark,
        "payments",
        [make_payment(1, "a", "2016-04-01"), make_payment(2, "a", "2016-06-10")],
    )
    backfill.backfill_scores(initial_df, out, [april, june, july])
    history = backfill.backfill_scores(
        make_df(spark, "payments", [make_payment(3, "b", "2016-06-10")]),
        out,
        [april, july],
    )
    assert sorted(history.select("end_date", "user_id").collect()) == [
        (june, "a"),
        (july, "b"),
    ]


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward_dir, out):
    records = tables.read_subscribers(spark, awkward_dir)
    updates = tables.read_updates(spark, awkward_dir)
    customer_table.merge_updates(
        customer_table.init_customer_table(records, out),
        updates,
        batches=5,
        stop_after=2,
    )
    customers = customer_table.init_customer_table(records.limit(0), out)
    customer_table.merge_updates(customers, updates, batches=2)
    customers.merge(
        customers.last_version() + 1,
        get_latest_updates(updates.where("logged_at < '2016-07-25'")),
    )
    assert customers.last_version() == 5
    assert_matches_sql(
        customers.read().drop("changed_at"),
        updates_sql.MERGE_CUSTOMER_UPDATES,
        awkward_dir,
    )


def test_merge_resumes_from_high_water_mark(spark, out):
    customers = customer_table.init_customer_table(
        make_df(spark, "subscribers", [record("a")]), out
    )
    updates = [
        update(1, "2016-07-21", user_id="b"),
        update(2, "2016-07-25", closed=True),
    ]
    customer_table.merge_updates(
        customers, make_df(spark, "subscriber_updates", updates)
    )
    updates += [
        update(3, "2016-07-25", user_id="c"),
        update(4, "2016-07-22", logged_at="2016-08-01"),
    ]
    customer_table.merge_updates(
        customers, make_df(spark, "subscriber_updates", updates)
    )
    assert ids(spark, f"{out}/customers/changes/2") == ["a", "c"]
    assert sorted(customers.read().select("user_id", "update_id").collect()) == [
        ("b", 1),
        ("c", 3),
    ]


def test_refresh_scores_is_idempotent(spark, out):
    retained_records = [record("same"), record("aged", "2016/7/5", 40, 1)]
    customer_table.store_scores(
        make_df(spark, "subscribers", [*retained_records, record("closed")]),
        out,
        DEFAULT_RULES,
    )
    current_df = make_df(
        spark, "subscribers", [*retained_records, record("new", "2016/7/30", 3000, 12)]
    )
    for _ in range(2):
        changes = customer_table.refresh_scores(
            current_df, out, DEFAULT_RULES.extended_to(date(2016, 7, 31))
        )
        assert sorted(row[:4] for row in changes.collect()) == [
            ("aged", ORDINARY_VALUE, LOW_VALUE, 26),
            ("closed", ORDINARY_VALUE, None, None),
            ("new", None, HIGH_VALUE, 1),
        ]
        stored_df = customer_table.result_table(spark, out).read()
        assert dict(stored_df.select("user_id", "R").collect()) == {
            "same": 21,
            "aged": 26,
            "new": 1,
        }
