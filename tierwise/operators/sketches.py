"""Ledger-wide distinct counts and heavy hitters, using fixed-size mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES
from tierwise.operators import ledger
from tierwise.operators.frames import reindex_to_grid

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Counters allocated per potential heavy hitter, to limit hash collisions with other accounts.
_COUNTERS_PER_CANDIDATE = 32


def active_payers(
    payments: DataFrame,
    start_date: date,
    end_date: date,
    recency_limits: Sequence[int] = DEFAULT_RULES.recency_limits,
) -> DataFrame:
    """Estimate distinct payers within each recency limit, for every day from ``start_date`` through ``end_date``.

    Only one HyperLogLog sketch per payment date is shuffled. Each rolling window is the union of its daily sketches.
    """
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    estimates = (
        ledger.filter_valid_payments(
            payments, start_date - timedelta(days=max(recency_limits)), end_date
        )
        .groupBy("pay_date")
        .agg(sf.hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"))
        .withColumn("max_recency", sf.explode(sf.lit(list(recency_limits))))
        .withColumn(
            "as_of_date",
            sf.expr("explode(sequence(pay_date, date_add(pay_date, max_recency)))"),
        )
        .filter(f"as_of_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
        .groupBy("as_of_date", "max_recency")
        .agg(sf.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS payers"))
    )
    return reindex_to_grid(
        estimates,
        "as_of_date date, max_recency int",
        dates,
        recency_limits,
        zero=["payers"],
    )


def frequent_payers(payments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find accounts with more than ``min_share`` of all payments, without shuffling the full ledger by customer.

    The first pass computes the total and hashes each row by account into a fixed number of counters. Duplicates
    and hash collisions can only inflate a counter, so there are no false negatives. The second pass computes exact
    payment counts for the accounts whose counter exceeds the threshold.
    """
    counter = sf.pmod(sf.xxhash64("user_id"), ceil(_COUNTERS_PER_CANDIDATE / min_share))
    # Payment IDs are sequential, so up to 64 of them are packed into one bitmap for the shuffle.
    valid_payments = ledger.filter_valid_payments(payments).withColumns(
        {"counter": counter, "run": sf.shiftright("payment_id", 6)}
    )
    distinct_count = sf.expr(
        "bit_count(bit_or(shiftleft(1L, int(payment_id & 63)))) AS n_payments"
    )
    counts = (
        valid_payments.groupingSets([["run"], ["counter"]], "run", "counter")
        .agg(distinct_count, sf.expr("count(*) AS n_rows"))
        .groupBy("counter")
        .agg(sf.expr("sum(if(counter IS NULL, n_payments, n_rows))"))
    )
    rows_by_counter = dict(counts.collect())
    total = rows_by_counter.pop(None, 0)
    candidate_counters = [
        counter_id
        for counter_id, n_rows in rows_by_counter.items()
        if n_rows > min_share * total
    ]
    return (
        valid_payments.filter(sf.col("counter").isin(candidate_counters))
        .groupBy("user_id", "run")
        .agg(distinct_count)
        .groupBy("user_id")
        .agg(
            sf.expr("sum(n_payments) AS n_payments"),
            sf.expr(f"{total}L AS total_payments"),
        )
        .filter(sf.col("n_payments") > min_share * total)
    )
