"""Generators for small random tables of edge-case values.

All data is synthetic, including the deliberately malformed CSV lines. To simulate skew, one hot user ID
accounts for about a third of the randomly generated rows, and one payment is duplicated hundreds of times.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from tests.builders import HEADER, make_contact, make_payment, update, upload

_NORMAL_IDS = [f"u{number}" for number in range(90)] + [
    "U1",
    "007",
    "7",
    "客户",
    "😀",
    "�",
    "#7",
    "null",
    "a,b",
]
_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    " u1",
    "u1 ",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r",
    "%0A",
    "\t",
]
_DATES = [
    "2016/7/20",
    "2016/07/20 23:59:59",
    "2016/7/13",
    "2016/7/12 0:00",
    "2016/7/5",
    "2016/07/05",
    "2016/7/4",
]
_DATES += [
    "2016/7/1",
    "2016/6/30",
    "2016/6/20",
    "2016/6/19",
    "2016/6/1",
    "2016/5/21",
    "2016/5/20",
    "2016/2/29",
]
_DATES += ["2016/7/21", "2016/7/30", "2016/7/31", "2016/8/1"]
_EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "2016-07-05",
    "2016/6/31",
    "2015/2/29",
    "0000/1/1",
    "2016/7/5 24:00",
    "２０１６/7/5",
]
_AMOUNTS = [
    0.004,
    0.01,
    49.99,
    49.995,
    50.0,
    99.99,
    199.99,
    200.0,
    399.99,
    500.0,
    1000.0,
    1999.99,
    2345.67,
    99999.99,
]
_EDGE_CASE_AMOUNTS = [None, 0.0, -0.0, -5.0, 100000.0, 499999.0, 1e300, inf, nan]
_EDGE_CASE_INTS = [None, 0, -1, 3, 14, 81, 100, 199, 2**31 - 1, -(2**31)]
_MALFORMED_LINES = [
    "",
    " \t ",
    HEADER,
    "u1,1,30",
    "u1;1;30;2016/7/5;5;1;",
    ",,,,,,",
    ",,,,,",
    "u1,1,30,2016/7/5,5,1,x,",
]
_MALFORMED_LINES += [
    "u1,F,x,2016/7/5,5,1,",
    "u1,1,30岁,2016/7/5,5,1,",
    "u1,1,30,2016/7/5,¥5,1,",
    "u1,1,30,,5,2.5,",
]
_MALFORMED_LINES += [
    "u1,1,30,2016/7/5,5,2147483648,",
    "u2,+1,030,2016/7/5,+5.50,01,",
    "u3,x",
    '"u4"',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "subscribers": [
            _record(rng) | dict(remark=rng.choice([None, "x"])) for _ in range(500)
        ],
        "subscriber_updates": [
            _random_update(rng, update_id) for update_id in range(-5, 200)
        ],
        "payments": [
            _random_payment(rng, payment_id) for payment_id in range(-5, 1500)
        ],
        "retention_labels": [_random_label(rng) for _ in range(300)],
    }
    tables["payments"] += [make_payment(2**62, "u5", "2016-07-01")] * 700
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
    tables["subscriber_csv"] = [
        *upload("only header.csv"),
        *upload(
            "007", *[_random_csv_line(rng) for _ in range(30)], header="﻿" + HEADER
        ),
        *upload(
            "_分店/a=b%20+.csv",
            *[_random_csv_line(rng) for _ in range(250)],
            *_MALFORMED_LINES,
        ),
        *upload("", *_MALFORMED_LINES[:5], header="u9,1,30,2016/7/5,5,1,"),
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    tables["campaign_contacts"] = [
        _random_contact(rng, contact_id) for contact_id in range(300)
    ] * 2
    return tables


def _sample_value(rng: Random, normal_values: list, edge_cases: list) -> object:
    return rng.choice(edge_cases if rng.random() < 0.1 else normal_values)


def _random_user_id(rng: Random, edge_cases: list = _EDGE_CASE_IDS) -> str | None:
    return (
        "walk-in"
        if rng.random() < 1 / 3
        else _sample_value(rng, _NORMAL_IDS, edge_cases)
    )


def _record(rng: Random) -> dict:
    return dict(
        user_id=_random_user_id(rng),
        gender=_sample_value(rng, [1, 2], _EDGE_CASE_INTS),
        age=_sample_value(
            rng, [15, 24, 25, 28, 41, 54, 55, 64, 65, 80], _EDGE_CASE_INTS
        ),
        last_pay_time=_sample_value(rng, _DATES, _EDGE_CASE_DATES),
        pay_num=_sample_value(rng, _AMOUNTS, _EDGE_CASE_AMOUNTS),
        pay_times=_sample_value(
            rng, [1, 1, 2, 3, 4, 5, 6, 10, 30, 99], _EDGE_CASE_INTS
        ),
    )


def _random_update(rng: Random, update_id: int) -> dict:
    changed_at = datetime(2016, 7, 21) + timedelta(hours=12 * rng.randrange(22))
    logged_at = changed_at + timedelta(days=rng.choice([-1, 0, 0, 12]))
    return update(update_id, changed_at, logged_at, rng.random() < 0.15, **_record(rng))


def _random_payment(rng: Random, payment_id: int) -> dict:
    paid_at = datetime(2016, 2, 25) + timedelta(
        days=rng.randrange(165), microseconds=rng.choice([0, -1, 10**10])
    )
    logged_at = paid_at + rng.choice(
        [
            timedelta(0),
            timedelta(hours=72),
            timedelta(hours=72, seconds=1),
            timedelta(90),
        ]
    )
    amount = _sample_value(
        rng,
        ["0.01", "10", "25", "49.99", "50", "333.33"],
        [None, "0", "-20", "1000", "99999.99"],
    )
    return make_payment(
        payment_id,
        _random_user_id(rng),
        _sample_value(rng, [paid_at], [paid_at, None]),
        amount,
        logged_at,
    )


def _random_label(rng: Random) -> dict:
    checked_on = date(2016, 9, rng.choice([1, 1, 2, 19, 19, 20]))
    return dict(
        user_id=_random_user_id(rng) or "",
        checked_on=checked_on,
        churned=_sample_value(rng, [0, 1], [None, 2]),
    )


def _random_contact(rng: Random, contact_id: int) -> dict:
    day = _sample_value(
        rng,
        ["2016-06-21", "2016-06-27", "2016-06-28", "2016-07-01"],
        [None, "2016-07-02", "2016-09-02"],
    )
    action = _sample_value(
        rng, ["newsletter", "win_back_offer"], [None, "", "NEWSLETTER", "it's new"]
    )
    return make_contact(
        contact_id,
        _random_user_id(rng),
        day,
        _sample_value(rng, [True, False], [None]),
        action,
    )


def _random_csv_line(rng: Random) -> str:
    fields = _record(rng) | dict(
        user_id=_random_user_id(rng, [None]), remark=rng.choice([None, "a, b"])
    )
    fields["pay_num"] = _sample_value(rng, _AMOUNTS, _EDGE_CASE_AMOUNTS[:6])
    cells = ["" if value is None else str(value) for value in fields.values()]
    cell_formats = ['"{}"', ' "{}" ', "{}", " {}\t"]
    return ",".join(
        rng.choice(cell_formats[:2] if "," in cell else cell_formats).format(cell)
        for cell in cells
    )
