"""Campaign experiments: control group assignment, treatment effect estimation and uplift modelling."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.labels import CAMPAIGN_ACTIONS
from tierwise.operators import churn, cleaning, ledger
from tierwise.operators.ranking import with_row_index
from tierwise.operators.regression import LogisticModel

STRATUM_COLUMNS = ("customer_value_level", "churn_risk")

# Pre-treatment covariates. Randomisation should balance them across each action's treatment and control groups.
_COVARIATES = (
    "past_times",
    "recent_times",
    "usual_amount",
    "days_silent",
    "days_known",
)

# All features are known as of the contact date. Uplift is highest for customers who are neither active nor long lapsed.
FEATURES = (
    "past_times = 0",
    "log1p(past_times)",
    "log1p(recent_times)",
    "log1p(usual_amount)",
    "log1p(days_known)",
    "days_silent / 30",
    "greatest(days_silent - 15, 0) / 30",
    "greatest(days_silent - 45, 0) / 30",
    "age IS NULL",
    "coalesce(age, 0) / 10",
    "gender <=> 2",
    *[f"lower(action) = '{action}'" for action in CAMPAIGN_ACTIONS],
)


def select_audience(
    scored: DataFrame,
    contacts: DataFrame,
    rules: RfmConfig = DEFAULT_RULES,
    control_share: float = 0.1,
    seed: int = 12345,
) -> DataFrame:
    """Select high- and medium-risk customers who were not contacted in the month up to the end date.

    Within each value level and risk stratum, exactly ``control_share`` of customers (rounded down) are flagged
    ``is_control``. Assignment uses a seeded hash of the user id, so it is independent of row order and file layout.
    """
    if not 0 <= control_share <= 1:
        raise ValueError("control_share must be from 0 to 1")
    is_recent = sf.col("contacted_on").between(
        *ledger.trailing_window(rules.end_date, rules.month_days)
    )
    contacted = (
        contacts.filter(is_recent & ~sf.col("is_control")).select("user_id").distinct()
    )
    at_risk = (
        churn.with_churn_risk(scored)
        .filter("churn_risk <> 'low'")
        .join(contacted, "user_id", "left_anti")
    )
    hashed = at_risk.select(
        "user_id", *STRATUM_COLUMNS, sf.xxhash64(sf.lit(seed), "user_id").alias("lot")
    )
    ranked = with_row_index(
        hashed, [sf.col(name) for name in (*STRATUM_COLUMNS, "lot", "user_id")]
    )
    strata = ranked.groupBy(*STRATUM_COLUMNS).agg(
        sf.count("*").alias("stratum_size"), sf.min("position").alias("first")
    )
    share = Fraction(control_share).limit_denominator()
    is_control = f"position - first < stratum_size * {share.numerator} DIV {share.denominator} AS is_control"
    return ranked.join(sf.broadcast(strata), list(STRATUM_COLUMNS)).selectExpr(
        "user_id", *STRATUM_COLUMNS, "stratum_size", is_control
    )


def participants(
    contacts: DataFrame, payments: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return campaign participants with their pre-treatment covariates and ``spend`` in the month after contact.

    Action, date and group come from each customer's first complete contact record, since later ones may depend on
    their response. Customers whose post-contact totals are outliers are excluded.
    """
    is_complete = "user_id <> '' AND action <> '' AND contacted_on IS NOT NULL AND is_control IS NOT NULL"
    first_contact = sf.expr(
        "min(struct(contacted_on, contact_id, action, is_control)) AS entry"
    )
    enrolled = (
        contacts.filter(is_complete)
        .groupBy("user_id")
        .agg(first_contact)
        .select("user_id", "entry.*")
    )
    post_period, pre_period = (
        f"days_ago BETWEEN {a} AND {b}"
        for a, b in ((-rules.month_days, -1), (1, rules.month_days))
    )
    aggregations = {
        "pay_times": f"sum(times) FILTER (WHERE {post_period})",
        "pay_num": f"sum(cents) FILTER (WHERE {post_period}) / 100",
        "recent_times": f"sum(times) FILTER (WHERE {pre_period})",
        "past_times": "sum(times) FILTER (WHERE days_ago > 0)",
        "usual_amount": "sum(cents) FILTER (WHERE days_ago > 0) / sum(times) FILTER (WHERE days_ago > 0) / 100",
        "days_silent": "min(days_ago) FILTER (WHERE days_ago > 0)",
        "days_known": "max(days_ago) FILTER (WHERE days_ago > 0)",
    }
    return (
        enrolled.join(ledger.daily_totals(payments), "user_id", "left")
        .withColumn("days_ago", sf.datediff("contacted_on", "pay_date"))
        .groupBy("user_id", "action", "contacted_on", "is_control")
        .agg(
            *[
                sf.expr(f"coalesce({agg_expr}, 0) AS {name}")
                for name, agg_expr in aggregations.items()
            ]
        )
        .filter(cleaning.within_limits(rules))
        .selectExpr(
            "* EXCEPT (pay_times, pay_num)",
            "pay_num AS spend",
            "int(pay_num > 0) AS responded",
        )
    )


def uplift_by_action(customers: DataFrame, retention_labels: DataFrame) -> DataFrame:
    """Estimate spend and churn uplift per action by comparing treated and control :func:`participants`.

    Churn is observed only for customers with a retention check after their contact date.
    """
    metrics_df = customers.join(
        churn.get_latest_outcomes(retention_labels), "user_id", "left"
    ).selectExpr(
        "action",
        "is_control",
        "stack(2, 'spend', spend, 'churn', double(if(checked_on > contacted_on, churned, NULL))) AS (metric, value)",
    )
    return _treatment_control_stats(metrics_df).selectExpr(
        "* EXCEPT (variance_treated, variance_control)",
        "mean_treated - mean_control AS uplift",
        "sqrt(try_divide(variance_treated, n_treated) + try_divide(variance_control, n_control)) AS std_error",
    )


def balance_by_action(customers: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Check pre-treatment covariate balance between treated and control :func:`participants` for each action.

    ``std_difference`` is the mean difference in pooled standard deviations, and ``balanced`` is true if its absolute
    value is at most ``tolerance``. Both are null if a group has fewer than two members or the covariate has zero
    variance in both groups.
    """
    covariates = [sf.col(name).cast("double") for name in _COVARIATES]
    group_stats = _treatment_control_stats(
        customers.unpivot(["action", "is_control"], covariates, "metric", "value")
    )
    return group_stats.selectExpr(
        "* EXCEPT (variance_treated, variance_control)",
        "try_divide(mean_treated - mean_control, sqrt((variance_treated + variance_control) / 2)) AS std_difference",
    ).withColumn("balanced", sf.abs("std_difference") <= tolerance)


def _treatment_control_stats(metrics_df: DataFrame) -> DataFrame:
    """Compute the count, mean and variance of ``value`` for the treatment and control groups, per action and metric."""
    aggregations = [
        sf.expr(f"{agg_func}(value) FILTER (WHERE {predicate}) AS {stat}_{group}")
        for stat, agg_func in (
            ("n", "count"),
            ("mean", "avg"),
            ("variance", "var_samp"),
        )
        for group, predicate in (
            ("treated", "NOT is_control"),
            ("control", "is_control"),
        )
    ]
    return metrics_df.groupBy("action", "metric").agg(*aggregations)


@dataclass(frozen=True)
class UpliftModel:
    """A T-learner with separate treatment and control models for the probability of paying within a month."""

    contacted: LogisticModel
    held_back: LogisticModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> UpliftModel:
        """Fit on :func:`participants` joined with age and gender, both of which may be null."""
        groups = (train_df.filter("NOT is_control"), train_df.filter("is_control"))
        return cls(
            *(LogisticModel.fit(group, "responded", FEATURES) for group in groups)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> UpliftModel:
        """Load the model from ``model_dir``."""
        return cls(
            LogisticModel.load(spark, f"{model_dir}/contacted"),
            LogisticModel.load(spark, f"{model_dir}/held_back"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        self.contacted.save(spark, f"{model_dir}/contacted")
        self.held_back.save(spark, f"{model_dir}/held_back")

    def prediction(self) -> Column:
        """Return the predicted uplift in payment probability, in [-1, 1]."""
        return self.contacted.prediction() - self.held_back.prediction()
