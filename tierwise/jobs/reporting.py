"""Reporting job: compute KPIs and the data for eight charts from an export of segmented customers."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.labels import ALL
from tierwise.operators import reports
from tierwise.operators.measures import tally
from tierwise.sources.export import read_export
from tierwise.sources.literals import literal_table
from tierwise.sources.outputs import publish_all
from tierwise.sources.schemas import SEGMENTS_SCHEMA
from tierwise.sources.scratch import materialized

_PREVIEW_ROWS = 5

# All dimensions the report groups by. They have at most a few thousand distinct combinations.
_PROFILE_COLUMNS = (
    "gender",
    "age",
    "is_repeat_customer",
    "customer_value_level",
    "cluster_label",
    "cluster_cn_label",
)

# Maps each section of the metrics table to (source table, label SQL expression, metric columns).
_SECTIONS = {
    "kpi": ("kpis", f"'{ALL}'", reports.KPIS),
    "level": ("level_shares", "customer_value_level", ("users", "pct", "avg_m")),
    "cluster_name": ("cluster_name_sizes", "cluster_cn_label", ("users",)),
    "cluster_id": ("cluster_id_sizes", "cluster_id", ("users",)),
    "gender": ("gender_sizes", "gender_label", ("users",)),
    "repeat": ("repeat_shares", "repeat_label", ("users", "pct")),
    "age": ("age_histogram", "string(bin)", ("users",)),
    "radar": (
        "level_radar",
        "customer_value_level",
        tuple(f"{axis}_norm" for axis in reports.RADAR_AXES),
    ),
}

logger = logging.getLogger(__name__)


def report_segments(
    spark: SparkSession, export_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Publish and return a preview, the KPIs and one table per chart, overwriting previous outputs.

    The export is pre-aggregated so that the nine summaries share a single scan.
    """
    segments = read_export(spark, export_path)
    preview = literal_table(
        spark, segments.orderBy("user_id").take(_PREVIEW_ROWS), SEGMENTS_SCHEMA
    )
    logger.info(
        "first customers of %s:\n%s",
        export_path,
        preview.toPandas().to_string(index=False),
    )
    users_desc = sf.desc("users")
    with materialized(
        tally(segments, *_PROFILE_COLUMNS).repartition(1), "tally"
    ) as aggregated:
        profiles = aggregated.coalesce(1)
        levels = reports.level_distribution(profiles)
        tables = {
            "preview": preview.coalesce(1),
            "kpis": reports.kpis(profiles),
            "level_shares": levels.orderBy("size_rank"),
            "cluster_name_sizes": reports.cluster_name_distribution(profiles).orderBy(
                users_desc
            ),
            "repeat_shares": reports.repeat_distribution(profiles).orderBy(users_desc),
            "age_histogram": reports.age_histogram(profiles).orderBy("bin"),
            "gender_sizes": reports.gender_distribution(profiles).orderBy(users_desc),
            "level_spend": levels.orderBy("spend_rank").select(
                "customer_value_level", "avg_m"
            ),
            "cluster_id_sizes": reports.cluster_id_distribution(profiles).orderBy(
                "cluster_id"
            ),
            "level_radar": reports.level_radar(profiles),
        }
        return publish_all(tables, output_dir)


def build_metrics_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the output of :func:`report_segments` into (section, label, metric, value) rows for a dashboard."""
    sections = [
        tables[name]
        .selectExpr(
            f"'{section}' AS section",
            f"{label_expr} AS label",
            *[f"double({m}) AS {m}" for m in metrics],
        )
        .unpivot(["section", "label"], metrics, "metric", "value")
        for section, (name, label_expr, metrics) in _SECTIONS.items()
    ]
    return reduce(DataFrame.union, sections)
