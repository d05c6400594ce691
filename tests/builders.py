"""Builders for synthetic test data. Each row builder returns a valid row by default."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

HEADER = "user_id,gender,age,last_pay_time,pay_num,pay_times,remark"

_TEXT = pa.string()
_INT = pa.int32()
_SERIAL = pa.int64()
_TIME = pa.timestamp("us")
_CORE_FIELDS = dict(
    user_id=_TEXT,
    gender=_INT,
    age=_INT,
    last_pay_time=_TEXT,
    pay_num=pa.float64(),
    pay_times=_INT,
)
_TABLE_SCHEMAS = {
    "subscribers": dict(**_CORE_FIELDS, remark=_TEXT),
    "subscriber_csv": dict(file_name=_TEXT, line_no=_SERIAL, line=_TEXT),
    "subscriber_updates": dict(
        update_id=_SERIAL,
        **_CORE_FIELDS,
        closed=pa.bool_(),
        changed_at=_TIME,
        logged_at=_TIME,
    ),
    "payments": dict(
        payment_id=_SERIAL,
        user_id=_TEXT,
        paid_at=_TIME,
        amount=pa.decimal128(12, 2),
        channel=_TEXT,
        logged_at=_TIME,
    ),
    "retention_labels": dict(user_id=_TEXT, checked_on=pa.date32(), churned=_INT),
    "campaign_contacts": dict(
        contact_id=_SERIAL,
        user_id=_TEXT,
        action=_TEXT,
        contacted_on=pa.date32(),
        is_control=pa.bool_(),
    ),
}


def record(
    user_id="a", last_pay_time="2016/7/10", pay_num=100.0, pay_times=2, **others
) -> dict:
    base = dict(
        user_id=user_id,
        gender=1,
        age=30,
        last_pay_time=last_pay_time,
        pay_num=pay_num,
        pay_times=pay_times,
    )
    return base | others


def update(update_id, changed_at, logged_at=None, closed=False, **fields) -> dict:
    timestamps = dict(
        changed_at=_parse_timestamp(changed_at),
        logged_at=_parse_timestamp(logged_at or changed_at),
    )
    return record(**fields) | dict(update_id=update_id, closed=closed, **timestamps)


def make_payment(payment_id, user_id, paid_at, amount="50", logged_at=None) -> dict:
    timestamps = dict(
        paid_at=_parse_timestamp(paid_at),
        logged_at=_parse_timestamp(logged_at or paid_at),
    )
    return dict(
        payment_id=payment_id,
        user_id=user_id,
        amount=amount and Decimal(amount),
        channel="app",
        **timestamps,
    )


def make_contact(
    contact_id, user_id, contacted_on, is_control=False, action="newsletter"
) -> dict:
    contact_date = contacted_on and date.fromisoformat(contacted_on)
    return dict(
        contact_id=contact_id,
        user_id=user_id,
        action=action,
        contacted_on=contact_date,
        is_control=is_control,
    )


def upload(file_name: str, *lines: str, header: str = HEADER) -> list[dict]:
    return [
        dict(file_name=file_name, line_no=line_no, line=line)
        for line_no, line in enumerate([header, *lines], 1)
    ]


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    arrow_table = _to_arrow_table(table, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written with no rows."""
    data_dir.mkdir(exist_ok=True)
    for table in _TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
            row_group_size=97,
        )
    return str(data_dir)


def write_csv(path: Path, *lines: str, header: str = HEADER) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[table]))


def _parse_timestamp(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value
