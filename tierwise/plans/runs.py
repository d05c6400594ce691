"""End-to-end batch jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.jobs import reporting, segmentation
from tierwise.jobs.full_run import FullRun
from tierwise.jobs.period_review import review_period
from tierwise.operators.segments import SegmentModel
from tierwise.plans.clusters import assign_stored_centres
from tierwise.plans.inputs import (
    current_subscribers,
    dated_subscribers,
    rules_for_feeds,
)
from tierwise.sources.export import read_export, write_export
from tierwise.sources.schemas import UPLOAD_FIELDS
from tierwise.sources.scratch import create_scratch_folder, temporary_table_name
from tierwise.sources.tables import (
    read_payments,
    read_retention_labels,
    read_subscribers,
    read_upload_lines,
    table_path,
)
from tierwise.sources.uploads import temporary_upload_folder
from tierwise.sources.warehouse import register_external_table

SECOND_QUARTER = RfmConfig(start_date=date(2016, 4, 1), end_date=date(2016, 6, 30))


def segment_customers_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Count quality issues in the CSV uploads, then clean, score and cluster; export one CSV and return its rows."""
    output_dir = create_scratch_folder(spark, "segments")
    with temporary_upload_folder(
        read_upload_lines(spark, data_dir), output_dir
    ) as upload_dir:
        run = segmentation.segment_files(
            spark, upload_dir, output_dir, rules, fields=UPLOAD_FIELDS
        )
    return read_export(spark, run.export_path)


def segment_report_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Export the segmented warehouse customers, report on the export, and return KPIs and chart data as one table."""
    output_dir = create_scratch_folder(spark, "report")
    export_path = write_export(
        assign_stored_centres(spark, data_dir, rules), output_dir
    )
    return reporting.build_metrics_table(
        reporting.report_segments(spark, export_path, output_dir)
    )


def segment_table_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Segment the billing extract from one warehouse table into another, labelling clusters by their profiles."""
    location = f"{create_scratch_folder(spark, 'segments')}/result_table"
    with temporary_table_name(spark, "subscribers") as source, temporary_table_name(
        spark, "segments"
    ) as target:
        register_external_table(spark, source, table_path(data_dir, "subscribers"))
        schema = segmentation.segment_table(
            spark, source, target, rules, result_location=location
        ).schema
    return spark.read.schema(schema).parquet(location)


def resumable_full_run(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Stop after loading the uploads, resume with segmentation and reporting, and return row counts per stage."""
    lines = read_upload_lines(spark, data_dir)
    output_dir = create_scratch_folder(spark, "full_run")
    with temporary_upload_folder(lines, output_dir) as upload_dir, temporary_table_name(
        spark, "customers"
    ) as table:
        full_run = FullRun(
            spark, upload_dir, table, output_dir, rules, fields=UPLOAD_FIELDS
        )
        full_run.run(stop_after="load")
        return full_run.run()


def resegment_saved_model_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Save the stored centres as a model, refine it on updated customers, and return old and new assignments."""
    output_dir = create_scratch_folder(spark, "resegment")
    model_dir = f"{output_dir}/segment_model"
    SegmentModel.with_stored_centres(dated_subscribers(spark, data_dir, rules)).save(
        spark, model_dir
    )
    return segmentation.resegment(
        current_subscribers(spark, data_dir, rules),
        model_dir,
        output_dir,
        rules_for_feeds(rules),
    )


def period_review_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = SECOND_QUARTER
) -> DataFrame:
    """Publish a period's scores, churn risk, trends, personas, recommendations and forecasts; return its customers."""
    tables = (
        read(spark, data_dir)
        for read in (read_subscribers, read_payments, read_retention_labels)
    )
    return review_period(*tables, create_scratch_folder(spark, "review"), rules)
