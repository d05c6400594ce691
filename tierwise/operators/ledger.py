"""Per-customer aggregations over the payment ledger.

The ledger contains duplicate payments and is heavily skewed towards shared accounts. Deduplication therefore
shuffles by payment, which distributes evenly, and each task pre-aggregates before the shuffle by customer.
For a large ledger, both partition counts are derived from its input files, which bounds the data per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.functions.amounts import to_cents
from tierwise.sources.partitions import repartition_if_large, estimate_num_partitions

# Start and end dates, both inclusive.
DateRange = tuple[date, date]

# Allowed lateness: a daily total is final this many hours after its payments were made.
SETTLE_HOURS = 72

# Each customer's daily payments are salted into this many buckets by payment ID to reduce skew from hot accounts.
_SALT_BUCKETS = 1024
_SALTED_KEYS = ("user_id", "pay_date", "lane")


def trailing_window(last: date, num_days: int) -> DateRange:
    """Return the inclusive range of ``num_days`` days ending on ``last``."""
    return last - timedelta(days=num_days - 1), last


def is_late(settle_hours: int = SETTLE_HOURS) -> Column:
    """Return a predicate for late-arriving payments, logged more than ``settle_hours`` after they were made."""
    return sf.expr(f"logged_at > paid_at + INTERVAL {settle_hours} HOURS")


def filter_valid_payments(
    payments: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep payments with a user ID, a timestamp and a positive amount, made from ``first`` through ``last``.

    Adds ``pay_date`` and ``cents``, and does not deduplicate. Refunds are excluded rather than subtracted.
    """
    conditions = ["user_id <> ''", "paid_at IS NOT NULL", "amount > 0"]
    if first:
        conditions.append(f"paid_at >= TIMESTAMP_NTZ '{first}'")
    if last:
        conditions.append(f"paid_at < TIMESTAMP_NTZ '{last + timedelta(days=1)}'")
    derived_cols = {
        "pay_date": sf.expr("date(paid_at)"),
        "cents": to_cents(sf.col("amount")),
    }
    return payments.filter(" AND ".join(conditions)).withColumns(derived_cols)


def deduplicate_payments(
    payments: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Deduplicate valid payments, returning ``user_id``, ``pay_date``, ``cents`` and the salt bucket ``lane``."""
    valid_df = filter_valid_payments(payments, first, last).select(
        "payment_id", "user_id", "pay_date", "cents"
    )
    salted_df = valid_df.withColumn(
        "lane", sf.pmod(sf.xxhash64("payment_id"), _SALT_BUCKETS)
    )
    return (
        repartition_if_large(salted_df, *_SALTED_KEYS)
        .groupBy(*salted_df.columns)
        .count()
        .drop("payment_id", "count")
    )


def subtotals(
    payments: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return partial counts (``times``) and sums (``cents``) of deduplicated payments by ``user_id`` and ``pay_date``.

    For a large ledger the result is partitioned by customer, so all of a customer's downstream aggregation state
    is held by one task instead of by every task that processed one of their payments.
    """
    deduplicated_df = deduplicate_payments(payments, first, last)
    num_partitions = estimate_num_partitions(payments)
    if not num_partitions:
        return deduplicated_df.selectExpr("user_id", "pay_date", "1L AS times", "cents")
    bucket_totals = deduplicated_df.groupBy(*_SALTED_KEYS).agg(
        sf.expr("count(*) AS times"), sf.expr("sum(cents) AS cents")
    )
    return bucket_totals.drop("lane").repartition(num_partitions, "user_id")


def daily_totals(payments: DataFrame, last: date | None = None) -> DataFrame:
    """Sum ``times`` and ``cents`` by customer and ``pay_date``. Even a hot account has at most one row per day."""
    agg_exprs = sf.expr("sum(times) AS times"), sf.expr("sum(cents) AS cents")
    return subtotals(payments, last=last).groupBy("user_id", "pay_date").agg(*agg_exprs)


def window_totals(payments: DataFrame, windows: Mapping[str, DateRange]) -> DataFrame:
    """Aggregate payments over named date windows, which may overlap.

    Returns one row per customer who paid within the overall span of the windows. Each window NAME adds the payment
    count ``NAME_times``, the sum ``NAME_cents``, and the first and last payment dates ``NAME_first`` and
    ``NAME_last``. The ledger is scanned once, and Spark prunes unused aggregates.
    """
    agg_exprs = []
    for name, (first, last) in windows.items():
        in_window = f"pay_date >= DATE '{first}' AND pay_date <= DATE '{last}'"
        agg_exprs += [
            f"sum(if({in_window}, times, 0)) AS {name}_times",
            f"sum(if({in_window}, cents, 0)) AS {name}_cents",
            f"min(if({in_window}, pay_date, NULL)) AS {name}_first",
            f"max(if({in_window}, pay_date, NULL)) AS {name}_last",
        ]
    start_dates, end_dates = zip(*windows.values())
    return (
        subtotals(payments, min(start_dates), max(end_dates))
        .groupBy("user_id")
        .agg(*map(sf.expr, agg_exprs))
    )


def period_totals(payments: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Aggregate the period's payments into billing extract columns: ``pay_times``, ``pay_num`` and last ``pay_date``."""
    return window_totals(
        payments, {"period": (rules.start_date, rules.end_date)}
    ).selectExpr("user_id", *billing_record_exprs("period"))


def billing_record_exprs(window_name: str) -> list[str]:
    """Build SQL expressions that map a window's totals to the billing record columns."""
    return [
        f"{window_name}_times AS pay_times",
        f"{window_name}_cents / 100 AS pay_num",
        f"{window_name}_last AS pay_date",
    ]


def pay_days(payments: DataFrame, last: date | None = None) -> DataFrame:
    """Collect each customer's distinct payment dates through ``last`` into the sorted array ``days``.

    The array has at most one element per day regardless of payment volume, and deduplication needs no separate
    shuffle. Supports streaming DataFrames.
    """
    days = sf.expr("sort_array(collect_set(pay_date)) AS days")
    return filter_valid_payments(payments, last=last).groupBy("user_id").agg(days)
