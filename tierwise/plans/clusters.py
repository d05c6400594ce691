"""Queries that fit, apply and evaluate customer clustering models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import cluster_stats, kmeans, reports, scaling
from tierwise.operators.scoring import is_reportable
from tierwise.operators.segments import CENTRE_COLUMNS, STORED_CENTRES, SegmentModel
from tierwise.plans.inputs import dated_subscribers, scored_uploads
from tierwise.sources.scratch import materialize, create_scratch_folder


def scale_rfm_features(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Standardise and min-max scale the RFM clustering features of every customer with a payment date."""
    return scaling.scaled_features(dated_subscribers(spark, data_dir, rules))


def fit_cluster_centres(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Fit k-means with k=4 and return each cluster's centre, size and cost.

    The result is independent of the input's row order and file layout.
    """
    with kmeans.points_of(dated_subscribers(spark, data_dir, rules)) as points:
        return cluster_stats.centre_table(spark, kmeans.fit(points))


def refine_stored_centres(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Warm-start k-means from the stored centres so that cluster labels stay stable across runs."""
    with kmeans.points_of(dated_subscribers(spark, data_dir, rules)) as points:
        fit_result = kmeans.refine(points, STORED_CENTRES)
    return cluster_stats.centre_table(spark, fit_result).withColumn(
        "rounds", sf.lit(fit_result.iterations)
    )


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Fit k-means for k=2 to 8 and report the explained variance, to validate the choice of k=4."""
    with kmeans.points_of(dated_subscribers(spark, data_dir, rules)) as points:
        return cluster_stats.sweep_cluster_counts(points)


def cluster_seed_stability(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Measure the stability of each of the four clusters across five initialisation seeds."""
    with kmeans.points_of(dated_subscribers(spark, data_dir, rules)) as points:
        return cluster_stats.seed_stability(points)


def cluster_profile(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return each fitted cluster's name, centre, customer share, mean RFM metrics, mean age and repeat rate."""
    scored = materialize(dated_subscribers(spark, data_dir, rules), "scores")
    return cluster_stats.profile_clusters(scored, SegmentModel.fit(scored))


def apply_saved_model(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Fit a model on warehouse data, save and reload it, and label newly uploaded customers without refitting."""
    model_dir = create_scratch_folder(spark, "segment_model")
    SegmentModel.fit(dated_subscribers(spark, data_dir, rules)).save(spark, model_dir)
    labelled = SegmentModel.load(spark, model_dir).assign(
        scored_uploads(spark, data_dir, rules)
    )
    return labelled.select(
        "user_id", *scaling.COORDINATES, "cluster_label", *CENTRE_COLUMNS
    )


def assign_stored_centres(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Assign each customer to the nearest stored centre and return the 14 result columns."""
    scored, model = _with_stored_model(spark, data_dir, rules)
    return model.segment(scored)


def cluster_shares(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the customer count and share for each stored cluster name."""
    return reports.cluster_name_distribution(
        assign_stored_centres(spark, data_dir, rules)
    )


def cluster_silhouette(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Measure the separation of the stored clusters using every customer's exact silhouette score."""
    scored, model = _with_stored_model(spark, data_dir, rules)
    return cluster_stats.silhouette_scores(model.assign(scored.filter(is_reportable())))


def level_cluster_crosstab(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate the rule-based value levels and stored clusters to check their consistency."""
    return cluster_stats.level_crosstab(*_with_stored_model(spark, data_dir, rules))


def _with_stored_model(
    spark: SparkSession, data_dir: str, rules: RfmConfig
) -> tuple[DataFrame, SegmentModel]:
    scored = materialize(dated_subscribers(spark, data_dir, rules), "scores")
    return scored, SegmentModel.with_stored_centres(scored)
