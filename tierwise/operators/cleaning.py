"""From raw billing records to one trustworthy record per customer.

The order of the steps matters. Invalid rows go first, so they never displace a good record. Outliers go
last, so a customer whose latest record is an outlier is dropped rather than scored on a stale one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.functions.dates import parse_pay_date


def validation_checks(rules: RfmConfig) -> dict[str, str]:
    """The SQL conditions that a valid row meets, by the name of the fault. A null fails its test."""
    return {
        "missing_user": "user_id <> ''",
        "bad_gender": f"gender IN ({', '.join(map(str, rules.genders))})",
        "bad_age": f"age >= {rules.min_age} AND age <= {rules.max_age}",
        "missing_time": "last_pay_time IS NOT NULL",
        # NaN is above every number, so it passes here and is cut as an outlier. Parquet statistics omit it.
        "bad_amount": "(pay_num > 0 OR isnan(pay_num))",
        "bad_times": "pay_times > 0",
    }


def is_valid(rules: RfmConfig) -> Column:
    """True for a row that passes every row test."""
    return sf.expr(" AND ".join(validation_checks(rules).values()))


def within_limits(rules: RfmConfig) -> Column:
    """True for totals that are not outliers."""
    return sf.expr(
        f"pay_num < {rules.amount_limit}D AND pay_times < {rules.times_limit}"
    )


def with_pay_date(records: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``pay_date``, the day of the last payment; null if its text names no day."""
    return records.withColumn(
        "pay_date", parse_pay_date(sf.col("last_pay_time"), rules.iso_dates)
    )


def filter_valid_records(
    records: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """The rows that pass the row tests, with their ``pay_date``."""
    return with_pay_date(records.filter(is_valid(rules)), rules)


def dedup_sort_key(*tie_breakers: str) -> Column:
    """A struct that is smallest for the valid record to keep, and from which that record can be restored.

    The latest date wins, undated records last; then the most payments, the highest amount (NaN highest),
    and the lowest age, gender and date text. So the choice never depends on the order of the rows.
    """
    fields = (
        "pay_date IS NULL AS undated",
        "-unix_date(pay_date) AS minus_day",
        "-pay_times AS minus_times",
        "NOT isnan(pay_num) AS is_number",
        "-pay_num AS minus_amount",
        "age",
        "gender",
        "last_pay_time",
        *tie_breakers,
    )
    return sf.expr(f"struct({', '.join(fields)})")


def unpack_sort_key(customers: DataFrame) -> DataFrame:
    """Turn the column ``kept``, a :func:`preference`, back into the core columns and ``pay_date``."""
    return customers.selectExpr(
        "user_id",
        "kept.gender",
        "kept.age",
        "kept.last_pay_time",
        "-kept.minus_amount AS pay_num",
        "-kept.minus_times AS pay_times",
        "date_from_unix_date(-kept.minus_day) AS pay_date",
        "* EXCEPT (user_id, kept)",
    )


def get_latest_records(
    records: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """The core columns and ``pay_date`` of each customer's preferred valid record.

    As an aggregate this also runs on a stream, and every task reduces a busy account to one row before
    the shuffle.
    """
    return unpack_sort_key(
        filter_valid_records(records, rules)
        .groupBy("user_id")
        .agg(sf.min(dedup_sort_key()).alias("kept"))
    )


def clean_customers(records: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """The core columns and ``pay_date`` of every customer whose latest valid record is no outlier."""
    return get_latest_records(records, rules).filter(within_limits(rules))
