"""Tests for KeyedTable, scratch storage, session defaults and splitting feeds into batches."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as sf

from tests.builders import make_df, make_payment
from tests.plans import get_executed_plan
from tierwise.session import session_defaults
from tierwise.sources import files, scratch, warehouse
from tierwise.sources.feeds import split_by_arrival
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.literals import literal_table
from tierwise.sources.outputs import publish, publish_all

SCHEMA = "name string, value int, serial int, gone boolean"


@pytest.fixture
def table(spark, out):
    table = KeyedTable(spark, out, SCHEMA, "name", ("serial",), "gone", compact_after=3)
    table.replace(0, rows(spark, ("a", 1, None, False), ("b", 2, None, False)))
    return table


def rows(spark, *values):
    return literal_table(spark, values, SCHEMA)


def content(table, **kwargs):
    return dict(table.read(**kwargs).select("name", "value").collect())


def test_merge_inserts_updates_and_deletes(spark, table):
    table.merge(
        1, rows(spark, ("a", 10, 1, False), ("b", None, 1, True), ("c", 3, 1, False))
    )
    assert content(table) == {"a": 10, "c": 3}
    assert content(table, as_of=0) == {"a": 1, "b": 2}
    assert content(
        table, keys=literal_table(spark, [("b",), ("c",)], "name string")
    ) == {"c": 3}
    difference = table.difference(1).select("name", "value", "sign").collect()
    assert sorted(difference) == [("a", 1, -1), ("a", 10, 1), ("b", 2, -1), ("c", 3, 1)]


def test_stale_change_is_ignored_even_after_compaction(spark, table, out):
    table.merge(1, rows(spark, ("a", None, 9, True)))
    for version in range(2, 6):
        table.merge(
            version,
            rows(spark, ("a", version, version, False), ("b", version, 1, False)),
        )
    assert sorted(path.name for path in Path(out, "snapshots").iterdir()) == ["0", "3"]
    assert content(table) == {"b": 5}


def test_uncommitted_version_is_ignored(spark, table, out):
    rows(spark, ("a", 666, 1, False)).write.parquet(f"{out}/changes/1")
    assert (table.last_version(), content(table)) == (0, {"a": 1, "b": 2})
    table.merge(1, rows(spark, ("b", 20, 1, False)))
    assert content(table) == {"a": 1, "b": 20}


def test_version_directory_count_stays_bounded(spark, table, out):
    for version in range(1, 13):
        table.merge(version, rows(spark, ("b", version, version, False)))
    assert content(table) == {"a": 1, "b": 12} and content(table, as_of=11) == {
        "a": 1,
        "b": 11,
    }
    assert len(list(Path(out).glob("*/[0-9]*"))) == 6


def test_key_lookup_does_not_shuffle_bucketed_snapshot(spark, out, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "200",
        }
    )
    table = KeyedTable(spark, out, SCHEMA, "name", ("serial",), "gone", bucketed=True)
    table.replace(0, rows(spark, *[(str(i), i, None, False) for i in range(100)]))
    table.merge(1, rows(spark, ("7", 70, 1, False)))
    difference = table.difference(1).select("value", "sign")
    plan = get_executed_plan(difference)
    scan_index = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    join_index = max(i for i, line in enumerate(plan[:scan_index]) if "Join" in line)
    assert not any("Exchange" in line for line in plan[join_index:scan_index])
    assert sorted(difference.collect()) == [(7, -1), (70, 1)]


def test_failed_write_preserves_existing_data(spark, table, out):
    valid_df = rows(spark, ("a", 1, None, False))
    failing_df = valid_df.repartition(2).withColumn(
        "value", sf.raise_error("lost").cast("int")
    )
    with scratch.temporary_table_name(spark, "test") as table_name:
        warehouse.create_table_if_not_exists(spark, table_name, SCHEMA)
        warehouse.overwrite_table(valid_df, table_name)
        publish_all({"one": valid_df, "two": valid_df}, out)
        for write in (
            lambda: publish(failing_df, out, "one"),
            lambda: publish_all({"one": valid_df.limit(0), "two": failing_df}, out),
            lambda: warehouse.overwrite_table(failing_df, table_name),
            lambda: table.replace(0, failing_df),
        ):
            with pytest.raises((PySparkException, Py4JJavaError)):
                write()
        assert spark.table(table_name).collect() == valid_df.collect()
    assert (
        spark.read.parquet(f"{out}/one", f"{out}/two").collect()
        == valid_df.collect() * 2
    )
    assert content(table) == {"a": 1, "b": 2}


def test_new_table_is_empty(spark, out):
    table = KeyedTable(spark, out, SCHEMA, "name")
    assert (table.last_version(), content(table)) == (None, {})


def test_write_text_overwrites_without_leaving_extra_files(spark, out):
    for text in ("first", "第二"):
        files.write_text(spark, f"{out}/note", text)
        assert files.read_text(spark, f"{out}/note") == text
        assert [path.name for path in Path(out).iterdir()] == ["note"]


def test_temporary_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with pytest.raises(KeyError), scratch.temporary_folder(spark, "test") as temp_dir:
        files.write_text(spark, f"{temp_dir}/note", "text")
        raise KeyError
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_dir.startswith(checkpoint_dir)
    assert files.exists(spark, checkpoint_dir) and not files.exists(spark, temp_dir)


def test_create_scratch_folder_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "an.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.create_scratch_folder(spark, "test")


def test_session_defaults_preserve_explicit_config_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    original_value = spark.conf.get(explicit_key)
    with session_defaults(spark, {explicit_key: "999", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_split_by_arrival_returns_each_row_once_in_order(spark, batches):
    times = [
        "2016-03-13 02:30",
        "2016-03-13 02:30",
        "2016-03-14",
        "2016-03-20 00:00:00.000001",
    ]
    feed = make_df(
        spark, "payments", [make_payment(i, "a", time) for i, time in enumerate(times)]
    )
    feed_batches = split_by_arrival(feed, batches)
    assert len(feed_batches) == batches
    assert [
        row.payment_id for batch in feed_batches for row in batch.rows.collect()
    ] == [0, 1, 2, 3]
