"""Declared schemas of the inputs and of the exported result."""

from collections.abc import Iterable

CORE_SCHEMA = "user_id string, gender int, age int, last_pay_time string, pay_num double, pay_times int"

SUBSCRIBERS_SCHEMA = f"{CORE_SCHEMA}, remark string"
LOADED_SCHEMA = f"file_name string, {CORE_SCHEMA}"
UPLOAD_LINES_SCHEMA = "file_name string, line_no bigint, line string"
UPDATES_SCHEMA = f"update_id bigint, {CORE_SCHEMA}, closed boolean, changed_at timestamp_ntz, logged_at timestamp_ntz"
PAYMENTS_SCHEMA = (
    "payment_id bigint, user_id string, paid_at timestamp_ntz, amount decimal(12,2), channel string, "
    "logged_at timestamp_ntz"
)
RETENTION_LABELS_SCHEMA = "user_id string, checked_on date, churned int"
CAMPAIGN_CONTACTS_SCHEMA = "contact_id bigint, user_id string, action string, contacted_on date, is_control boolean"

_CUSTOMER_SCHEMA = "user_id string, gender int, age int, R int, F double, M double"
_CLUSTER_SCHEMA = "cluster_label int, cluster_cn_label string"
_SCORES_SCHEMA = "R_score int, F_score int, M_score int, rfm_total_score int, customer_value_level string, is_repeat_customer int"
RESULT_SCHEMA = f"{_CUSTOMER_SCHEMA}, {_SCORES_SCHEMA}"
SEGMENTS_SCHEMA = f"{_CUSTOMER_SCHEMA}, {_CLUSTER_SCHEMA}, {_SCORES_SCHEMA}"


def column_types(schema: str) -> dict[str, str]:
    """Map column names to types, in column order, for one of this module's schemas."""
    return dict(field.split(" ") for field in schema.split(", "))


CORE_COLUMNS = tuple(column_types(CORE_SCHEMA))
UPLOAD_FIELDS = tuple(column_types(SUBSCRIBERS_SCHEMA))
RESULT_COLUMNS = tuple(column_types(RESULT_SCHEMA))
SEGMENT_COLUMNS = tuple(column_types(SEGMENTS_SCHEMA))


def missing_core_columns(columns: Iterable[str]) -> list[str]:
    """Return the core columns missing from ``columns``, ignoring case."""
    present = {column.lower() for column in columns}
    return [column for column in CORE_COLUMNS if column not in present]


def require_core_columns(columns: Iterable[str], source: str) -> None:
    """Raise a ``ValueError`` listing the missing columns unless all six core columns are present."""
    if missing := missing_core_columns(columns):
        raise ValueError(f"{source} lacks the core columns {', '.join(missing)}")
