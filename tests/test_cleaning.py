"""Tests for customer deduplication, validation and the auditing of dropped records."""

from collections import Counter
from math import nan

import pytest

from tests.builders import make_df, record
from tests.comparison import assert_same_rows
from tierwise.operators import cleaning, quality
from tierwise.sources.schemas import CORE_COLUMNS
from tierwise.sources.tables import read_subscribers


def clean(spark, *records):
    cleaned_df = cleaning.clean_customers(make_df(spark, "subscribers", list(records)))
    return [
        row.asDict()
        for row in cleaned_df.select(*CORE_COLUMNS).orderBy("user_id").collect()
    ]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (
            record(last_pay_time="2016/7/10"),
            record(last_pay_time="2016/7/9", pay_times=9),
        ),
        (record(last_pay_time="0001/1/1"), record(last_pay_time="n/a", pay_times=9)),
        (record(pay_times=3), record(last_pay_time="2016/7/10 23:00", pay_num=900.0)),
        (record(pay_num=100.01), record(age=20)),
        (record(age=29, gender=2), record()),
        (record(), record(gender=2, last_pay_time="2016/07/10")),
        (record(last_pay_time="2016/07/10"), record()),
    ],
)
def test_deduplication_keeps_preferred_record_regardless_of_order(spark, winner, loser):
    assert (
        clean(spark, winner, loser) == clean(spark, loser, winner, winner) == [winner]
    )


def test_invalid_record_does_not_replace_valid_record(spark):
    assert clean(spark, record(), record(last_pay_time="2016/7/19", age=81)) == [
        record()
    ]


@pytest.mark.parametrize(
    "outlier", [record(pay_num=100000.0), record(pay_num=nan), record(pay_times=100)]
)
def test_drops_customer_when_deduplicated_record_is_outlier(spark, outlier):
    assert clean(spark, record(), outlier) == []


def test_user_ids_are_compared_exactly(spark):
    ids = [" ", " a", "01", "1", "A", "a", "a "]
    assert [
        row["user_id"] for row in clean(spark, *map(record, [*ids, "", None]))
    ] == ids


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean_customers(read_subscribers(spark, awkward_dir))
    assert_same_rows(
        cleaning.clean_customers(cleaned_df).collect(), cleaned_df.collect()
    )


def test_deduplication_keeps_one_record_across_partitions(spark):
    rows = (
        [record()] * 40
        + [record(last_pay_time="2016/7/1")] * 9
        + [record(last_pay_time="2016/7/19", gender=3)]
    )
    outcome_rows = quality.with_outcome(
        make_df(spark, "subscribers", rows).repartition(7)
    ).collect()
    assert Counter((row.last_pay_time, row.outcome) for row in outcome_rows) == {
        ("2016/7/10", "kept"): 1,
        ("2016/7/10", "duplicate"): 39,
        ("2016/7/1", "duplicate"): 9,
        ("2016/7/19", "bad_gender"): 1,
    }


def test_audit_keeps_same_customers_as_cleaning(spark, awkward_dir):
    subscribers_df = read_subscribers(spark, awkward_dir)
    cleaned_df = cleaning.clean_customers(subscribers_df)
    audited_df = quality.audit_records(subscribers_df).filter("clean")
    assert_same_rows(
        audited_df.select(*cleaned_df.columns).collect(), cleaned_df.collect()
    )
