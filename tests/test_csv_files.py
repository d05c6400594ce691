"""Tests for reading customer CSV files and writing the export. All data, including malformed lines, is synthetic."""

import gzip
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as sf

from tests.builders import HEADER, make_df, record, upload, write_csv
from tests.comparison import assert_same_rows
from tierwise.operators import scoring
from tierwise.operators.segments import SegmentModel
from tierwise.sources import customer_csv
from tierwise.sources.export import read_export, write_export
from tierwise.sources.schemas import SEGMENT_COLUMNS
from tierwise.sources.uploads import unpack_uploads

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def segments(spark, *user_ids):
    scored_df = scoring.rfm_result(
        make_df(spark, "subscribers", list(map(record, user_ids)))
    )
    return SegmentModel.with_stored_centres(scored_df).segment(scored_df).repartition(3)


def list_file_names(folder):
    return sorted(path.name for path in Path(folder).iterdir())


def test_fields_are_trimmed_unquoted_and_cast(spark, tmp_path):
    lines = [
        "﻿" + HEADER,
        ' 007 ,\t1, 20 ,2016/7/5 9:30,"1.5",2,"a, b"',
        "  ",
        '"",,,,,,',
    ]
    (tmp_path / "a b+c%.csv").write_bytes("\r\n".join(lines).encode())
    assert_same_rows(
        customer_csv.records(customer_csv.read_files(spark, str(tmp_path))).collect(),
        [
            ("a b+c%.csv", "007", 1, 20, "2016/7/5 9:30", 1.5, 2),
            ("a b+c%.csv", *[None] * 6),
        ],
    )


def test_detects_malformed_lines_regardless_of_column_pruning(spark, tmp_path):
    reasons = {
        "u,1": "field_count",
        "u,1,20,2016/7/5,1,1": "field_count",
        "u,1,20,2016/7/5,1,1,x,y": "field_count",
        "," * 30_000: "field_count",
        HEADER: "gender",
        "u,1,old,2016/7/5,x,1,": "age",
        "u,1,20,2016/7/5,¥1,1,": "pay_num",
        "u,1,20,2016/7/5,30d,1,": "pay_num",
        'u,1,20,2016/7/5,0x1p3,1,"a, b"': "pay_num",
        "u,1,20,2016/7/5,12f,x,": "pay_num",
        "u,1,20,2016/7/5,1,2.5,": "pay_times",
    }
    write_csv(tmp_path / "a.csv", "u,1,999,junk,1,1,", *reasons)
    parsed_df = customer_csv.read_files(spark, str(tmp_path))
    assert customer_csv.records(parsed_df).count() == 1
    assert (
        dict(customer_csv.malformed_lines(parsed_df).select("line", "reason").collect())
        == reasons
    )


@pytest.mark.parametrize("folder", ["", "day=2016-07-20"])
def test_accepts_header_with_reordered_and_extra_columns(spark, tmp_path, folder):
    header = "Pay_Times,home town,USER_ID,age,gender,pay_num,last_pay_time"
    write_csv(tmp_path / folder / "a.csv", "2,x,12,20,1,5,2016/7/5", header=header)
    parsed_df = customer_csv.read_files(spark, str(tmp_path))
    assert customer_csv.records(parsed_df).collect() == [
        ("a.csv", "12", 1, 20, "2016/7/5", 5.0, 2)
    ]


def test_resolves_columns_by_name_when_file_headers_differ(spark, tmp_path):
    write_csv(tmp_path / "a.csv", "a,1,20,2016/7/5,80,2,")
    swapped = ',user_id,gender,age,last_pay_time, "pay_times",pay_num\n0,b,1,20,2016/7/5,2,80\n1,c,1,20,2016/7/5,2,x\n'
    (tmp_path / "b{1}.csv.gz").write_bytes(gzip.compress(swapped.encode()))
    parsed_df = customer_csv.read_files(spark, str(tmp_path))
    totals_df = customer_csv.records(parsed_df).select(
        "user_id", "pay_num", "pay_times"
    )
    assert sorted(totals_df.collect()) == [("a", 80, 2), ("b", 80, 2)]
    assert customer_csv.malformed_lines(parsed_df).collect() == [
        ("b{1}.csv.gz", "1,c,1,20,2016/7/5,2,x", "pay_num")
    ]


def test_rejects_header_missing_required_column(spark, tmp_path):
    write_csv(tmp_path / "a.csv", header="user_id,gender,age,last_pay_time,pay_num")
    with pytest.raises(ValueError, match="pay_times"):
        customer_csv.read_files(spark, str(tmp_path))


def test_unpack_uploads_preserves_header_and_raw_lines(spark, out):
    lines = ['#1,"a, b", x\t,\\', '""', "'q';男"]
    unpack_uploads(
        make_df(
            spark, "subscriber_csv", upload("a.csv", *lines) + upload("b.csv")
        ).coalesce(1),
        out,
    )
    actual = {
        path.parent.name: path.read_text(encoding="utf-8").splitlines()
        for path in Path(out).glob("*/*.csv")
    }
    assert actual == {
        "upload=a.csv.parts": [HEADER, *lines],
        "upload=b.csv.parts": [HEADER],
    }


@pytest.mark.parametrize("single_file", [True, False])
def test_export_round_trips_and_overwrites_previous_export(spark, out, single_file):
    write_export(segments(spark, "earlier"), out, single_file)
    df = segments(
        spark,
        " a ",
        "a,b",
        'q"q',
        "x\ny",
        "r\r",
        "%0A",
        "%250A",
        "#c",
        "\\",
        "007",
        "客户",
        "user_id",
        "\t",
    )
    exported_df = read_export(spark, write_export(df, out, single_file))
    assert exported_df.dtypes == df.dtypes
    assert_same_rows(exported_df.collect(), df.collect())


def test_export_writes_single_file_with_one_header(spark, out):
    lines = (
        Path(write_export(segments(spark, "a", "b", "c"), out))
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert list_file_names(out) == ["customer_segments.csv"]
    assert lines[0] == ",".join(SEGMENT_COLUMNS)
    assert sorted(line[0] for line in lines[1:]) == ["a", "b", "c"]


def test_export_merges_part_files_on_file_system_with_native_concat(
    spark, out, settings
):
    settings(
        {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    )
    df = segments(spark, "a", "b", "c")
    assert_same_rows(read_export(spark, write_export(df, out)).collect(), df.collect())
    assert list_file_names(out) == ["customer_segments.csv"]


def test_single_file_export_fails_fast_when_file_system_cannot_merge_parts(
    spark, tmp_path, settings
):
    settings({"fs.viewfs.mounttable.store.link./data": tmp_path.as_uri()})
    with pytest.raises(ValueError, match="folder of parts"):
        write_export(segments(spark, "a"), "viewfs://store/data/out")
    assert list_file_names(tmp_path) == []
    assert (
        read_export(
            spark, write_export(segments(spark, "a"), "viewfs://store/data/out", False)
        ).count()
        == 1
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_failed_export_preserves_previous_export(spark, out, single_file):
    path = write_export(segments(spark, "a"), out, single_file)
    with pytest.raises(SPARK_ERRORS):
        write_export(
            segments(spark, "b").withColumn("age", sf.raise_error("lost").cast("int")),
            out,
            single_file,
        )
    assert read_export(spark, path).first().user_id == "a"
    assert not single_file or list_file_names(out) == ["customer_segments.csv"]


def test_read_export_raises_on_schema_mismatch(spark, tmp_path):
    write_csv(tmp_path / "a.csv", "u,1,20,2016/7/5,1,1,")
    with pytest.raises(SPARK_ERRORS):
        read_export(spark, str(tmp_path / "a.csv")).collect()
