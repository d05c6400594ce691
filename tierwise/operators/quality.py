"""Data quality checks for the billing extract and the ledger, and audits of the cleaning steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.functions.amounts import percent
from tierwise.functions.lookups import first_match
from tierwise.functions.rfm import SCORES
from tierwise.labels import VALUE_LEVELS
from tierwise.operators import cleaning, ledger, scoring
from tierwise.operators.frames import reindex_to_grid, percent_of_total
from tierwise.operators.measures import summarize, tally
from tierwise.sources.partitions import repartition_if_large
from tierwise.sources.schemas import CORE_COLUMNS

KEPT = "kept"
OUTCOMES = (
    *cleaning.validation_checks(DEFAULT_RULES),
    "duplicate",
    "amount_outlier",
    "times_outlier",
    "undated",
    "future_payment",
    KEPT,
)

# Missing and invalid values in the four columns required for scoring. A row can have several issues.
QUALITY_ISSUE_CONDITIONS = {
    "n_missing_user": "coalesce(user_id, '') = ''",
    "n_missing_time": "last_pay_time IS NULL",
    "n_bad_amount": "coalesce(pay_num, 0) <= 0",
    "n_bad_times": "coalesce(pay_times, 0) <= 0",
}

_AMOUNT_TOLERANCE = 0.005


def profile_date_strings(
    records: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct non-null ``last_pay_time`` with its parsed date and row count."""
    value_counts = (
        records.filter("last_pay_time IS NOT NULL")
        .groupBy("last_pay_time")
        .agg(sf.expr("count(*) AS n_rows"))
    )
    return cleaning.with_pay_date(value_counts, rules).select(
        "last_pay_time", "pay_date", "n_rows"
    )


def audit_records(records: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Clean raw records and compute audit counts in one scan and one shuffle.

    Returns one row per customer with their latest record, ``n_rows`` and a ``clean`` flag. An extra
    row with a null ``user_id`` counts the invalid records and their quality issues. For parsed CSV
    input, that row also counts malformed lines, which are excluded from the record counts.
    """
    well_formed = (
        "malformed_line IS NULL" if "malformed_line" in records.columns else "true"
    )
    is_valid = sf.col("valid")
    customers = (
        cleaning.with_pay_date(records, rules)
        .withColumn("valid", sf.expr(well_formed) & cleaning.is_valid(rules))
        .withColumn("customer", sf.expr("if(valid, user_id, NULL)"))
        .groupBy("customer")
        .agg(
            sf.min(sf.when(is_valid, cleaning.dedup_sort_key())).alias("kept"),
            sf.expr(f"count_if({well_formed}) AS n_rows"),
            sf.expr(f"count_if(NOT {well_formed}) AS n_malformed"),
            *[
                sf.expr(f"count_if({well_formed} AND {condition}) AS {issue}")
                for issue, condition in QUALITY_ISSUE_CONDITIONS.items()
            ],
        )
        .withColumnRenamed("customer", "user_id")
    )
    return cleaning.unpack_sort_key(customers).withColumn(
        "clean", cleaning.within_limits(rules).eqNullSafe(True)
    )


def cleaning_funnel(audit: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Aggregate :func:`audit_records` output into one row of issue counts and row counts after each cleaning step."""
    return (
        scoring.with_metrics(audit, rules)
        .withColumn("reportable", scoring.is_reportable())
        .selectExpr(
            "coalesce(sum(n_rows), 0) AS n_raw",
            *[
                f"coalesce(sum({issue}), 0) AS {issue}"
                for issue in ("n_malformed", *QUALITY_ISSUE_CONDITIONS)
            ],
            "coalesce(sum(n_rows) FILTER (WHERE user_id IS NOT NULL), 0) AS n_valid",
            "count(user_id) AS n_unique",
            "count_if(clean) AS n_clean",
            "count_if(clean AND is_repeat_customer = 1) AS n_repeat",
            "count_if(clean AND pay_date IS NOT NULL) AS n_dated",
            "count_if(clean AND reportable) AS n_exported",
        )
    )


def quality_report(funnel: DataFrame) -> DataFrame:
    """Report issue counts, valid rate, repeat rate and exported row count from a run's :func:`cleaning_funnel`."""
    return funnel.select(
        "n_raw",
        *QUALITY_ISSUE_CONDITIONS,
        "n_clean",
        sf.expr("n_raw - n_clean AS n_removed"),
        percent(sf.col("n_clean"), sf.col("n_raw")).alias("valid_pct"),
        "n_repeat",
        percent(sf.col("n_repeat"), sf.col("n_clean")).alias("repeat_pct"),
        "n_exported",
    )


def with_outcome(records: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``outcome`` to every row of a stored table: the first cleaning rule that rejects it, or ``kept``.

    Invalid rows are labelled without a shuffle. Valid rows get a row ID that is stable across scans of the same files.
    An aggregation over the core columns finds each customer's surviving row ID. Full rows are then shuffled only
    once, by row ID, so a high-volume account does not cause skew.
    """
    failure_conditions = {
        check: sf.expr(f"({condition}) IS NOT TRUE")
        for check, condition in cleaning.validation_checks(rules).items()
    }
    invalid_records = records.withColumn(
        "outcome", first_match(failure_conditions)
    ).filter("outcome IS NOT NULL")
    valid_records = cleaning.filter_valid_records(
        records.withColumn("_row", sf.monotonically_increasing_id()), rules
    )
    survivor_ids = valid_records.groupBy("user_id").agg(
        sf.min(cleaning.dedup_sort_key("_row"))["_row"].alias("_survivor")
    )
    reject_conditions = {
        "duplicate": "_survivor IS NULL",
        "amount_outlier": f"pay_num >= {rules.amount_limit}D",
        "times_outlier": f"pay_times >= {rules.times_limit}",
        "undated": "pay_date IS NULL",
        "future_payment": f"pay_date > DATE '{rules.end_date}'",
    }
    outcome = first_match(
        {name: sf.expr(condition) for name, condition in reject_conditions.items()},
        KEPT,
    )
    joined = valid_records.join(
        survivor_ids.select("_survivor"), sf.expr("_row = _survivor"), "left"
    )
    return invalid_records.unionByName(
        joined.withColumn("outcome", outcome).drop("pay_date", "_row", "_survivor")
    )


def outcome_breakdown(rejected_records: DataFrame, n_raw: int) -> DataFrame:
    """Return the row count and percentage per outcome. The kept count is ``n_raw`` minus the rejected rows."""
    counts = rejected_records.groupBy("outcome").agg(sf.count("*").alias("n_rows"))
    return (
        reindex_to_grid(counts, "outcome string", OUTCOMES, zero=["n_rows"])
        .withColumn(
            "n_rows",
            sf.expr(f"if(outcome = '{KEPT}', {n_raw} - sum(n_rows) OVER (), n_rows)"),
        )
        .withColumn("pct", percent_of_total("n_rows"))
    )


def duplicate_audit(records: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Summarize the conflicts between duplicates for each customer with multiple valid rows.

    ``lost`` flags customers for whom deduplication keeps an outlier even though a usable row exists.
    """
    versions = (
        records.filter(cleaning.is_valid(rules))
        .groupBy(*CORE_COLUMNS)
        .agg(sf.count("*").alias("copies"))
    )
    scored = scoring.score(cleaning.with_pay_date(versions, rules), rules)
    level = sf.col("customer_value_level")
    level_bit = first_match(
        {1 << index: level == name for index, name in enumerate(VALUE_LEVELS)}
    )
    return (
        scored.withColumn("usable", cleaning.within_limits(rules))
        .groupBy("user_id")
        .agg(
            sf.expr("sum(copies) AS n_rows"),
            sf.expr("count(*) AS n_versions"),
            sf.expr("sum(if(usable, 0, copies)) AS n_outliers"),
            sf.bit_count(
                sf.bit_or(sf.when(sf.col("usable"), level_bit).otherwise(0))
            ).alias("n_levels"),
            (
                sf.bool_or("usable")
                & ~sf.min(cleaning.dedup_sort_key("usable"))["usable"]
            ).alias("lost"),
        )
        .filter("n_rows > 1")
    )


def outlier_limit_sweep(
    records: DataFrame,
    amount_limits: Sequence[int] = (10_000, 50_000, 100_000, 500_000),
    times_limits: Sequence[int] = (30, 50, 100, 200),
    rules: RfmConfig = DEFAULT_RULES,
) -> DataFrame:
    """Return the customer count, high-value customer count and mean spend for each pair of outlier limits.

    Customers are aggregated once, under the strictest limits they pass. Only that small aggregate is then
    exploded across the looser limits.
    """
    loosest_rules = replace(
        rules, amount_limit=max(amount_limits), times_limit=max(times_limits)
    )
    scored = scoring.score(
        cleaning.clean_customers(records, loosest_rules), rules
    ).filter(scoring.is_reportable())
    strictest_limits = {
        "least_amount_limit": first_match(
            {limit: sf.col("pay_num") < limit for limit in sorted(amount_limits)}
        ),
        "least_times_limit": first_match(
            {limit: sf.col("pay_times") < limit for limit in sorted(times_limits)}
        ),
    }
    counts_within_limits = (
        tally(
            scored.withColumns(strictest_limits),
            *strictest_limits,
            "customer_value_level",
        )
        .withColumn("amount_limit", sf.explode(sf.lit(list(amount_limits))))
        .withColumn("times_limit", sf.explode(sf.lit(list(times_limits))))
        .filter(
            "amount_limit >= least_amount_limit AND times_limit >= least_times_limit"
        )
    )
    summary = summarize(
        counts_within_limits,
        ["amount_limit", "times_limit"],
        "users",
        "high_value_users",
        "avg_m",
    )
    key_schema = "amount_limit int, times_limit int"
    return reindex_to_grid(
        summary,
        key_schema,
        amount_limits,
        times_limits,
        zero=["users", "high_value_users"],
    )


def reconcile_with_ledger(
    customers: DataFrame, payments: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the totals of clean customers who paid in the period against the ledger, adding a ``status``."""
    record_totals = customers.filter(
        f"pay_date BETWEEN DATE '{rules.start_date}' AND DATE '{rules.end_date}'"
    ).selectExpr("user_id", "pay_times AS record_times", "pay_num AS record_amount")
    ledger_totals = ledger.period_totals(payments, rules).selectExpr(
        "user_id", "pay_times AS ledger_times", "pay_num AS ledger_amount"
    )
    status_sql = f"""CASE
        WHEN ledger_times IS NULL THEN 'only_record'
        WHEN record_times IS NULL THEN 'only_ledger'
        WHEN record_times = ledger_times AND abs(record_amount - ledger_amount) < {_AMOUNT_TOLERANCE} THEN 'match'
        ELSE 'differs' END"""
    return record_totals.join(ledger_totals, "user_id", "full").withColumn(
        "status", sf.expr(status_sql)
    )


def ledger_quality(payments: DataFrame) -> DataFrame:
    """Count valid payments, duplicates and rejected rows by reason for each ledger ingestion date.

    Each rejected row is attributed to the first matching reason. ``n_late`` counts late-arriving valid payments.
    """
    outcome_conditions = {
        "n_missing_user": "coalesce(user_id, '') = ''",
        "n_missing_time": "paid_at IS NULL",
        "n_refunds": "amount < 0",
        "n_missing_amount": "coalesce(amount, 0) = 0",
        "n_counted": "true",
    }
    outcome_code = first_match(
        {
            code: sf.expr(condition)
            for code, condition in enumerate(outcome_conditions.values())
        }
    )
    derived_cols = {
        "logged_on": sf.expr("date(logged_at)"),
        "fate": outcome_code,
        "late": ledger.is_late(),
    }
    return (
        repartition_if_large(
            payments.withColumns(derived_cols).select("payment_id", *derived_cols),
            "payment_id",
        )
        .groupBy("payment_id", *derived_cols)
        .agg(sf.expr("count(*) AS deliveries"))
        .groupBy("logged_on")
        .agg(
            sf.expr("sum(deliveries) AS n_rows"),
            sf.expr("sum(deliveries - 1) AS n_copies"),
            *[
                sf.expr(f"count_if(fate = {code}) AS {name}")
                for code, name in enumerate(outcome_conditions)
            ],
            sf.expr(
                f"count_if(late AND fate = {len(outcome_conditions) - 1}) AS n_late"
            ),
        )
    )


def score_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return customer counts per score in two populations, with each score column's population stability index (PSI).

    Add-one smoothing keeps the PSI finite when a score has no customers.
    """
    combined = baseline.selectExpr(*scoring.SCORE_COLUMNS, "true AS in_base").union(
        current.selectExpr(*scoring.SCORE_COLUMNS, "false AS in_base")
    )
    counts = (
        combined.unpivot("in_base", list(scoring.SCORE_COLUMNS), "score_name", "score")
        .groupBy("score_name", "score")
        .agg(
            sf.expr("count_if(in_base) AS base_users"),
            sf.expr("count_if(NOT in_base) AS new_users"),
        )
    )
    count_cols = ["base_users", "new_users"]
    grid = reindex_to_grid(
        counts,
        "score_name string, score int",
        scoring.SCORE_COLUMNS,
        SCORES,
        zero=count_cols,
    )
    score_window = Window.partitionBy("score_name")
    p, q = (
        smoothed / sf.sum(smoothed).over(score_window)
        for smoothed in (sf.col(name) + 1 for name in count_cols)
    )
    return grid.withColumn("psi", (q - p) * sf.ln(q / p)).withColumn(
        "psi", sf.sum("psi").over(score_window)
    )
