"""Boundary tests for the row-level rules."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from math import nextafter
from random import Random

import pytest
from pyspark.sql import functions as sf

from tests.builders import make_df, record
from tierwise.config import DEFAULT_RULES, ClusterConfig, RfmConfig
from tierwise.functions import rfm
from tierwise.functions.amounts import round_to_cent, to_cents
from tierwise.functions.dates import parse_pay_date
from tierwise.labels import HIGH_VALUE, LOW_VALUE, MEDIUM_VALUE, ORDINARY_VALUE
from tierwise.operators import cleaning, history, scoring
from tierwise.sources.literals import literal_table


def evaluate(spark, function, values, data_type):
    df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(sf.col("value"))).collect())


def test_parse_pay_date_accepts_optional_padding_and_time(spark):
    texts = [
        "2016/7/5",
        "2016/07/05",
        "2016/7/5 9:30",
        "2016/07/5 09:30:15",
        "2016/7/5 23:59:59",
        "2016/7/5 0:00",
    ]
    assert set(evaluate(spark, parse_pay_date, texts, "string").values()) == {
        date(2016, 7, 5)
    }


def test_parse_pay_date_uses_proleptic_gregorian_calendar(spark):
    expected = {
        "2016/2/29": date(2016, 2, 29),
        "1900/2/29": None,
        "1582/10/10": date(1582, 10, 10),
        "0001/1/1": date.min,
        "9999/12/31": date.max,
        "2016/3/13 2:30": date(2016, 3, 13),
    }
    assert evaluate(spark, parse_pay_date, expected, "string") == expected


def test_parse_pay_date_returns_null_for_invalid_input(spark):
    texts = [
        "",
        "n/a",
        "2016-07-05",
        "20160705",
        "16/7/5",
        "0000/1/1",
        "2016/6/31",
        "2016/13/1",
        "2016/0/1",
        None,
    ]
    texts += [
        " 2016/7/5",
        "2016/7/5 ",
        "2016/7/5\n",
        "2016/7/5 24:00",
        "2016/7/5 9:5",
        "2016/7/5 9:30:60",
        "２016/7/5",
    ]
    assert set(evaluate(spark, parse_pay_date, texts, "string").values()) == {None}


def test_parse_pay_date_accepts_iso_format_when_enabled(spark):
    day = date(2016, 7, 5)
    expected = {
        "2016-07-05": day,
        "2016-07-05 9:30": day,
        "2016/7/5": day,
        "2016-7-5": None,
        "2016-06-31": None,
    }
    assert (
        evaluate(
            spark,
            lambda text: parse_pay_date(text, accept_iso=True),
            expected,
            "string",
        )
        == expected
    )


def test_round_to_cent_matches_decimal_half_up(spark):
    rng = Random(0)
    ties = [(rng.randrange(10**7) + 0.5) / 100 for _ in range(3000)]
    values = [
        0.0,
        0.004,
        0.005,
        1.005,
        99.99 / 2,
        *ties,
        *[nextafter(tie, toward) for tie in ties for toward in (0, 1e9)],
    ]
    values += [
        rng.randrange(10**7) / 100 / months
        for months in (1, 2, 3, 7)
        for _ in range(3000)
    ]
    expected = {
        value: float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    }
    assert evaluate(spark, round_to_cent, values, "double") == expected


def test_to_cents_is_exact(spark):
    amounts = [
        Decimal(text) for text in ("0.01", "0.29", "1.15", "-4.35", "9999999999.99")
    ]
    assert evaluate(spark, to_cents, amounts, "decimal(12,2)") == {
        amount: amount * 100 for amount in amounts
    }


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    [
        (
            rfm.consume_months,
            "int",
            {-30: 1, 0: 1, 1: 1, 30: 1, 31: 2, 60: 2, 61: 3, None: None},
        ),
        (
            rfm.recency_score,
            "int",
            {-1: 5, 7: 5, 8: 4, 15: 4, 16: 3, 30: 3, 31: 2, 60: 2, 61: 1, None: 1},
        ),
        (
            rfm.frequency_score,
            "double",
            {0.99: 1, 1: 2, 1.99: 2, 2: 3, 2.99: 3, 3: 4, 4.99: 4, 5: 5, None: 1},
        ),
        (
            rfm.monetary_score,
            "double",
            {49.99: 1, 50: 2, 199.99: 2, 200: 3, 499.99: 3, 500: 4, 999.99: 4, 1000: 5},
        ),
        (
            rfm.value_level,
            "int",
            {5: LOW_VALUE, 6: ORDINARY_VALUE, 8: ORDINARY_VALUE, 9: MEDIUM_VALUE},
        ),
        (rfm.value_level, "int", {11: MEDIUM_VALUE, 12: HIGH_VALUE, 15: HIGH_VALUE}),
    ],
)
def test_rfm_functions_at_threshold_boundaries(spark, function, kind, expected):
    assert (
        evaluate(spark, lambda value: function(value, DEFAULT_RULES), expected, kind)
        == expected
    )


def test_scores_match_hand_calculated_examples(spark):
    expected = {
        ("2016/7/20", 3000, 12): (0, 6.0, 1500.0, 15, HIGH_VALUE, 1),
        ("2016/7/13", 800, 4): (7, 2.0, 400.0, 11, MEDIUM_VALUE, 1),
        ("2016/6/30", 200, 1): (20, 1.0, 200.0, 8, ORDINARY_VALUE, 0),
        ("2016/7/1", 99.99, 1): (19, 0.5, 50.0, 6, ORDINARY_VALUE, 0),
        ("2016/5/1", 49.99, 1): (80, 1.0, 49.99, 4, LOW_VALUE, 0),
        ("2016/7/25", 500, 2): (-5, 1.0, 250.0, 10, MEDIUM_VALUE, 1),
        ("n/a", 500, 2): (None, None, None, 3, LOW_VALUE, 1),
    }
    customers = cleaning.with_pay_date(
        make_df(spark, "subscribers", [record("a", *totals) for totals in expected])
    )
    columns = (
        "R",
        "F",
        "M",
        "rfm_total_score",
        "customer_value_level",
        "is_repeat_customer",
    )
    rows = (
        scoring.score(customers)
        .select("last_pay_time", "pay_num", "pay_times", *columns)
        .collect()
    )
    assert {row[:3]: row[3:] for row in rows} == expected


def test_custom_config_overrides_period_and_thresholds(spark):
    rules = RfmConfig(
        date(2020, 1, 1), date(2020, 3, 31), times_limit=500, level_limits=(15, 14, 13)
    )
    (row,) = scoring.rfm_result(
        make_df(spark, "subscribers", [record("a", "2020/3/21", 3000, 300)]), rules
    ).collect()
    assert (row.R, row.F, row.M, row.customer_value_level) == (
        10,
        100.0,
        1000.0,
        MEDIUM_VALUE,
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: RfmConfig(end_date=date(2016, 5, 31)),
        lambda: RfmConfig(recency_limits=(60, 30, 15, 7)),
        lambda: RfmConfig(level_limits=(12, 9)),
        lambda: RfmConfig(amount_limit=float("inf")),
        lambda: ClusterConfig(k=0),
    ],
)
def test_invalid_config_raises(build):
    with pytest.raises(ValueError):
        build()


def test_monthly_dates_clamp_to_month_end():
    expected = [
        date(2015, 12, 31),
        date(2016, 1, 31),
        date(2016, 2, 29),
        date(2016, 3, 31),
    ]
    assert history.monthly_dates(date(2016, 3, 31), 4) == expected
