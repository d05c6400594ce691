"""Main segmentation job: score customers from raw billing records and assign them to named clusters."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tierwise.config import DEFAULT_CLUSTERING, DEFAULT_RULES, ClusterConfig, RfmConfig
from tierwise.operators import cleaning, quality, scoring
from tierwise.operators.segments import CENTRE_COLUMNS, SegmentModel
from tierwise.session import session_defaults, uneven_file_read_conf
from tierwise.sources import customer_csv, warehouse
from tierwise.sources.export import write_export
from tierwise.sources.outputs import publish
from tierwise.sources.schemas import SEGMENTS_SCHEMA
from tierwise.sources.scratch import materialized

_ASSIGNMENT_COLUMNS = ("user_id", *scoring.METRICS, "customer_value_level")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SegmentationRun:
    """The export path of a run and the ``quality.cleaning_funnel`` counts for its input."""

    export_path: str
    funnel: Row


def segment_records(
    records: DataFrame,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    clustering: ClusterConfig = DEFAULT_CLUSTERING,
    *,
    single_file: bool = True,
    saved_model: SegmentModel | None = None,
    refine: bool = False,
) -> SegmentationRun:
    """Clean, score and cluster raw records, and export the result as CSV with clusters named by cluster ID.

    The records are read once and shuffled by customer once. Also publishes ``quality_report`` and saves
    the model to ``segment_model``. If ``saved_model`` is given, it is used instead of fitting a new model, and
    ``refine`` first updates its centroids on these customers. Its cluster IDs and names are preserved either way.
    """
    spark = records.sparkSession
    with materialized(
        quality.audit_records(records, rules), "audit", output_dir
    ) as audit:
        funnel = spark.createDataFrame(quality.cleaning_funnel(audit, rules).toArrow())
        quality_metrics = quality.quality_report(funnel)
        logger.info("data quality: %s", quality_metrics.first().asDict())

        scores = scoring.dated_scores(audit.filter("clean"), rules)
        if saved_model is None:
            model = SegmentModel.fit(
                scores, clustering, name_by_rank=False, output_dir=output_dir
            )
        else:
            model = (
                saved_model.refined(scores, clustering, output_dir)
                if refine
                else saved_model
            )
        export_path = write_export(model.segment(scores), output_dir, single_file)
    model.save(spark, f"{output_dir}/segment_model")
    publish(quality_metrics, output_dir, "quality_report")
    logger.info("exported the segments to %s", export_path)
    return SegmentationRun(export_path, funnel.first())


def segment_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    clustering: ClusterConfig = DEFAULT_CLUSTERING,
    *,
    fields: Sequence[str] | None = None,
    **options: object,
) -> SegmentationRun:
    """Run :func:`segment_records` on CSV files, forwarding ``options``. Malformed lines are counted and dropped."""
    records = customer_csv.read_files(spark, input_path, fields)
    with session_defaults(spark, uneven_file_read_conf(spark)):
        run = segment_records(records, output_dir, rules, clustering, **options)
    logger.info("dropped %d malformed lines of %s", run.funnel.n_malformed, input_path)
    return run


def segment_table(
    spark: SparkSession,
    source_table: str,
    result_table: str,
    rules: RfmConfig = DEFAULT_RULES,
    clustering: ClusterConfig = DEFAULT_CLUSTERING,
    *,
    result_location: str | None = None,
) -> DataFrame:
    """Segment a warehouse table with clusters named by rank, then overwrite and return the result table."""
    records = warehouse.read_customer_table(spark, source_table)
    warehouse.create_table_if_not_exists(
        spark, result_table, SEGMENTS_SCHEMA, result_location
    )
    with materialized(
        scoring.dated_scores(cleaning.clean_customers(records, rules), rules), "scores"
    ) as scores:
        return warehouse.overwrite_table(
            SegmentModel.fit(scores, clustering).segment(scores), result_table
        )


def resegment(
    customers: DataFrame,
    model_dir: str,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    refine: bool = True,
    single_file: bool = True,
) -> DataFrame:
    """Segment cleaned customers with the model saved in ``model_dir``, keeping cluster names stable across runs.

    With ``refine``, the centroids are first updated on these customers, and the refined model is saved to a sibling
    directory suffixed with the end date. Exports the segments as CSV. Publishes and returns ``assignments``, which has
    each customer's ``saved_label`` and current cluster. The saved model is never modified, so reruns are idempotent.
    """
    spark = customers.sparkSession
    saved_model = SegmentModel.load(spark, model_dir)
    with materialized(
        scoring.dated_scores(customers, rules), "scores", output_dir
    ) as scores:
        model = (
            saved_model.refined(scores, output_dir=output_dir)
            if refine
            else saved_model
        )
        baseline = saved_model.segment(scores).selectExpr(
            *_ASSIGNMENT_COLUMNS, "cluster_label AS saved_label"
        )
        combined = model.assign(baseline).select(
            *baseline.columns, "cluster_label", "cluster_cn_label", *CENTRE_COLUMNS
        )
        assignments = publish(combined, output_dir, "assignments")
        write_export(model.segment(scores), output_dir, single_file)
    if refine:
        model.save(spark, f"{model_dir.rstrip('/')}_{rules.end_date}")
    return assignments
