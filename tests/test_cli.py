"""End-to-end tests for every CLI command, from argument parsing to output."""

import subprocess
import sys
from pathlib import Path
from shutil import copy

import pytest

from tests.builders import record, write_csv, write_tables
from tests.comparison import assert_matches_sql
from tierwise.cli import build_parser
from tierwise.operators.segments import SegmentModel
from tierwise.plans import streams_sql, updates_sql
from tierwise.sources.scratch import temporary_table_name

# Synthetic customers with a non-default column layout and date range.
HEADER = "city,user_id,age,gender,last_pay_time,pay_times,pay_num"
LINES = (
    "x,1,20,1,2020/1/31,4,900",
    "y,2,40,2,2020/1/2,1,20",
    "z,3,60,2,2020/1/20,2,300",
)
PERIOD_ARGS = ("--start-date", "2020-01-01", "--end-date", "2020-01-31")


def call(spark, *argv):
    args = build_parser().parse_args(list(map(str, argv)))
    args.handler(spark, args)


@pytest.fixture
def extract(tmp_path):
    write_csv(tmp_path / "in" / "extract.csv", *LINES, header=HEADER)
    return tmp_path / "in" / "extract.csv"


def test_segment_and_report(spark, extract, out, capsys):
    call(
        spark,
        "segment",
        extract,
        out,
        *PERIOD_ARGS,
        "--clusters",
        2,
        "--amount-limit",
        900,
    )
    call(spark, "report", f"{out}/customer_segments.csv", out)
    assert sorted(
        spark.read.parquet(f"{out}/preview").select("user_id", "R").collect()
    ) == [("2", 29), ("3", 11)]
    assert "total_users" in capsys.readouterr().out


def test_load_and_segment_table(spark, extract, out):
    with temporary_table_name(spark, "test") as source_table, temporary_table_name(
        spark, "test"
    ) as result_table:
        call(spark, "load", extract, source_table, out)
        call(
            spark,
            "segment-table",
            source_table,
            result_table,
            *PERIOD_ARGS,
            "--location",
            f"{out}/result",
        )
    assert spark.read.parquet(f"{out}/result").count() == 3


def test_run_executes_full_pipeline(spark, extract, out):
    with temporary_table_name(spark, "test") as table_name:
        call(spark, "run", extract, table_name, out, *PERIOD_ARGS, "--parts")
    assert spark.read.parquet(f"{out}/report/kpis").first().total_users == 3


@pytest.mark.parametrize(
    ("command", "options", "output"),
    [
        ("quarantine", [], "removed_records"),
        ("churn-warnings", [], "churn_warnings"),
        ("churn-scores", ["--test-from", "2016-09-02"], "churn_scores"),
        ("value-trends", [], "declining_customers"),
        (
            "backfill",
            ["--dates", "2016-05-31", "2016-06-30"],
            "score_history/end_date=2016-06-30",
        ),
        (
            "campaign-audience",
            ["--end-date", "2016-07-31", "--control-share", 0.5, "--seed", 1],
            "control_group",
        ),
        ("campaign-targeting", ["--test-contacts-from", "2016-07-01"], "uplift_scores"),
    ],
)
def test_batch_commands_write_output(spark, awkward_dir, out, command, options, output):
    call(spark, command, awkward_dir, out, *options)
    assert not spark.read.parquet(f"{out}/{output}").isEmpty()


@pytest.mark.parametrize(
    ("command", "feed", "options", "sql"),
    [
        ("stream-quality", "subscriber_csv", [], streams_sql.STREAM_QUALITY_COUNTS),
        (
            "stream-totals",
            "payments",
            ["--end-date", "2016-07-31"],
            streams_sql.STREAM_RFM_FROM_PAYMENTS,
        ),
        (
            "stream-lapses",
            "payments",
            ["--as-of", "2016-07-31"],
            streams_sql.STREAM_LAPSE_ALERTS,
        ),
        (
            "stream-levels",
            "subscriber_updates",
            ["--end-date", "2016-07-31"],
            streams_sql.STREAM_LEVEL_COUNTS,
        ),
        (
            "stream-labels",
            "subscriber_updates",
            [],
            streams_sql.STREAM_CLUSTER_ASSIGNMENT,
        ),
        ("stream-spend", "payments", [], streams_sql.STREAM_DAILY_SPEND_BY_LEVEL),
    ],
    ids=["quality", "totals", "lapses", "levels", "labels", "spend"],
)
def test_parquet_stream_commands_match_sql(
    spark, awkward_dir, tmp_path, out, command, feed, options, sql
):
    (tmp_path / "inbox").mkdir()
    copy(f"{awkward_dir}/{feed}.parquet", tmp_path / "inbox")
    warehouse_args = (
        [awkward_dir]
        if command in ("stream-levels", "stream-labels", "stream-spend")
        else []
    )
    call(
        spark,
        command,
        tmp_path / "inbox",
        *warehouse_args,
        out,
        *options,
        "--save-to",
        tmp_path / "saved",
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/saved/*"), sql, awkward_dir)


def test_stream_centres_updates_centroids_from_saved_model(
    spark, awkward_dir, extract, tmp_path, out
):
    call(spark, "segment", extract, out, *PERIOD_ARGS, "--clusters", 2)
    (tmp_path / "inbox").mkdir()
    copy(f"{awkward_dir}/subscriber_updates.parquet", tmp_path / "inbox")
    options = ("--model", f"{out}/segment_model", "--save-to", out)
    call(spark, "stream-centres", tmp_path / "inbox", awkward_dir, out, *options)
    centroids = spark.read.parquet(f"{out}/current_centres").collect()
    assert len(centroids) == 2 and any(centroid.n_updates for centroid in centroids)


def test_csv_backlog_is_processed_in_micro_batches(spark, tmp_path, out):
    write_csv(tmp_path / "inbox" / "a.csv", "a,1,20,2020/1/30,10,1,")
    write_csv(tmp_path / "inbox" / "b.csv", "b,1,20,2020-01-29,10,1,")
    call(
        spark,
        "stream-scores",
        tmp_path / "inbox",
        out,
        *PERIOD_ARGS,
        "--iso-dates",
        "--batch-files",
        1,
        "--save-to",
        out,
    )
    assert dict(
        spark.read.parquet(f"{out}/current_scores").select("user_id", "R").collect()
    ) == {"a": 1, "b": 2}
    assert len(list(Path(out, "scores", "changes").iterdir())) == 2


def test_runs_query_by_name(spark, awkward_dir, out):
    call(spark, "query", "age_histogram", awkward_dir, "--save-to", out)
    assert spark.read.parquet(f"{out}/age_histogram").count() == 15


def test_query_applies_period_and_limit_options(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data",
        subscribers=[record("a", "2020/1/29"), record("b", "2020/1/9", 900)],
    )
    call(
        spark,
        "query",
        "rfm_result",
        data_dir,
        *PERIOD_ARGS,
        "--amount-limit",
        900,
        "--save-to",
        out,
    )
    assert spark.read.parquet(f"{out}/rfm_result").select(
        "user_id", "R", "M"
    ).collect() == [("a", 2, 100)]


def test_first_refresh_uses_extract_as_baseline(spark, awkward_dir, out):
    call(spark, "refresh", awkward_dir, out, "--end-date", "2016-07-31", "--batches", 2)
    changes_df = spark.read.parquet(f"{out}/level_changes/end_date=2016-07-31")
    assert_matches_sql(changes_df, updates_sql.REFRESH_SCORES, awkward_dir)


def test_saved_model_can_be_applied_or_refined(spark, awkward_dir, extract, out):
    call(spark, "segment", extract, out, *PERIOD_ARGS, "--clusters", 2)
    write_csv(extract, *LINES, "x,4,20,1,2020/1/25,9,2000", header=HEADER)
    call(
        spark,
        "segment",
        extract,
        f"{out}/applied",
        *PERIOD_ARGS,
        "--model",
        f"{out}/segment_model",
    )
    call(
        spark,
        "segment",
        extract,
        f"{out}/refined",
        *PERIOD_ARGS,
        "--model",
        f"{out}/segment_model",
        "--refine",
    )
    output_dirs = (out, f"{out}/applied", f"{out}/refined")
    saved, applied, refined = (
        SegmentModel.load(spark, f"{output_dir}/segment_model")
        for output_dir in output_dirs
    )
    assert applied == saved and refined.centres != saved.centres
    assert (refined.scaling, refined.names) == (saved.scaling, saved.names)

    call(spark, "resegment", awkward_dir, f"{out}/segment_model", f"{out}/updated")
    assignments = spark.read.parquet(f"{out}/updated/assignments").collect()
    assert assignments and all(
        row.saved_label == row.cluster_label for row in assignments
    )


def test_failed_job_returns_nonzero_exit_code(tmp_path, out):
    command = [
        sys.executable,
        "-m",
        "tierwise",
        "segment",
        str(tmp_path / "missing.csv"),
        out,
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode != 0 and "missing.csv" in result.stderr
