"""KPIs and chart data for the customer base.

The reports accept scored customers or a pre-aggregated ``tally`` of them. Their windows run over only a few groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise import labels
from tierwise.functions.lookups import first_match, lookup_name
from tierwise.functions.rfm import SCORES
from tierwise.operators.frames import reindex_to_grid, percent_of_total
from tierwise.operators.measures import measure_columns, summarize, tally
from tierwise.operators.scoring import SCORE_COLUMNS

KPIS = (
    "total_users",
    "avg_age",
    "male_pct",
    "female_pct",
    "repeat_pct",
    "avg_m",
    "high_value_avg_m",
)
AGE_BANDS = ((15, 24), (25, 34), (35, 44), (45, 54), (55, 64), (65, 80))
RADAR_LEVELS = labels.VALUE_LEVELS[:3]
RADAR_AXES = ("avg_m", "repeat_pct", "avg_age")


def kpis(customers: DataFrame) -> DataFrame:
    """Return the seven KPIs as a single row."""
    return summarize(customers, [], *KPIS)


def level_distribution(customers: DataFrame) -> DataFrame:
    """Return customer count, percentage and mean monthly spend per value level, ranked by count and by spend."""
    return summarize(customers, ["customer_value_level"], "users", "avg_m").select(
        "customer_value_level",
        "users",
        percent_of_total("users").alias("pct"),
        "avg_m",
        sf.expr("rank() OVER (ORDER BY users DESC) AS size_rank"),
        sf.expr("rank() OVER (ORDER BY avg_m DESC) AS spend_rank"),
    )


def gender_distribution(customers: DataFrame) -> DataFrame:
    """Return the customer count and percentage by gender."""
    return _distribution(customers, _gender_label())


def repeat_distribution(customers: DataFrame) -> DataFrame:
    """Return the count and percentage of repeat and one-time customers."""
    return _distribution(
        customers,
        lookup_name(sf.col("is_repeat_customer"), labels.REPEAT_NAMES).alias(
            "repeat_label"
        ),
    )


def cluster_name_distribution(segments: DataFrame) -> DataFrame:
    """Return the customer count and percentage by cluster name."""
    return _distribution(segments, sf.col("cluster_cn_label"))


def cluster_id_distribution(segments: DataFrame) -> DataFrame:
    """Return the customer count and percentage by cluster ID."""
    return _distribution(
        segments,
        sf.expr(f"concat('{labels.CLUSTER_PREFIX}', cluster_label)").alias(
            "cluster_id"
        ),
    )


def age_histogram(customers: DataFrame, bins: int = 15) -> DataFrame:
    """Count customers in equal-width bins between the minimum and maximum age, and include the overall mean age.

    The last bin includes its upper bound, and empty bins are kept. If all ages are equal, the range is widened
    by half a year on each side. Bins are assigned with integer arithmetic to avoid rounding errors at bin edges.
    """
    age_counts = tally(customers, "age").selectExpr(
        "*", "min(age) OVER () AS youngest", "max(age) OVER () AS oldest"
    )
    binned = age_counts.selectExpr(
        "age",
        "users",
        "if(oldest = youngest, youngest - 0.5D, youngest) AS lowest",
        "greatest(oldest - youngest, 1) AS span",
        f"if(oldest = youngest, {bins // 2}, (age - youngest) * {bins} DIV (oldest - youngest)) AS own_bin",
        f"explode(sequence(0, {bins - 1})) AS bin",
    )
    return binned.groupBy("bin").agg(
        sf.expr(f"max(lowest + bin * span / {bins}) AS age_from"),
        sf.expr(f"max(lowest + (bin + 1) * span / {bins}) AS age_to"),
        sf.expr(f"sum(if(least(own_bin, {bins - 1}) = bin, users, 0)) AS users"),
        *measure_columns("avg_age"),
    )


def level_radar(customers: DataFrame) -> DataFrame:
    """Return mean spend, repeat rate and mean age for the top three value levels, both raw and max-normalized."""
    level_stats = summarize(customers, ["customer_value_level"], *RADAR_AXES)
    normalized_exprs = [
        f"try_divide({axis}, max({axis}) OVER ()) AS {axis}_norm" for axis in RADAR_AXES
    ]
    return reindex_to_grid(
        level_stats, "customer_value_level string", RADAR_LEVELS
    ).selectExpr("*", *normalized_exprs)


def personas(customers: DataFrame) -> DataFrame:
    """Return customer count, mean spend and repeat rate by age band, gender and value level, with all subtotals."""
    band = first_match(
        {
            f"{low}-{high}": sf.expr(f"age BETWEEN {low} AND {high}")
            for low, high in AGE_BANDS
        },
        "other",
    )
    dimensions = ["age_band", "gender_label", "customer_value_level"]
    return (
        tally(
            customers,
            band.alias("age_band"),
            _gender_label(),
            "customer_value_level",
            "is_repeat_customer",
        )
        .cube(*dimensions)
        .agg(*measure_columns("users", "avg_m", "repeat_pct"))
        .fillna(labels.ALL, dimensions)
    )


def score_cells(customers: DataFrame) -> DataFrame:
    """Return the customer count and monthly spend for each of the 125 RFM score combinations."""
    summary = summarize(customers, SCORE_COLUMNS, "users", "total_m", "avg_m")
    grid = reindex_to_grid(
        summary,
        "R_score int, F_score int, M_score int",
        SCORES,
        SCORES,
        SCORES,
        zero=["users", "total_m"],
    )
    return grid.withColumn("spend_pct", percent_of_total("total_m"))


def _distribution(customers: DataFrame, group_col: Column) -> DataFrame:
    return summarize(customers, [group_col], "users").withColumn(
        "pct", percent_of_total("users")
    )


def _gender_label() -> Column:
    gender = sf.col("gender")
    return sf.coalesce(
        lookup_name(gender, labels.GENDER_NAMES), gender.cast("string")
    ).alias("gender_label")
