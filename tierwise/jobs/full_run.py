"""Run the load, segment and report jobs as a resumable pipeline."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_CLUSTERING, DEFAULT_RULES, ClusterConfig, RfmConfig
from tierwise.jobs.loading import ensure_customer_table, load_uploads
from tierwise.jobs.reporting import report_segments
from tierwise.jobs.segmentation import segment_records
from tierwise.sources import files
from tierwise.sources.export import export_path, read_export
from tierwise.sources.literals import literal_table
from tierwise.sources.warehouse import read_customer_table

JOBS = ("load", "segment", "report")
PROGRESS_FILE = "progress.json"

logger = logging.getLogger(__name__)

# Output row count for each stage of a job.
Counts = dict[str, int]


@dataclass(frozen=True)
class FullRun:
    """Pipeline that loads CSV files from ``input_path`` into the warehouse ``table`` and publishes to ``output_dir``.

    A job is checkpointed in ``progress.json`` only after all its outputs are written, and each job overwrites
    its own outputs, so a run can be interrupted at any point. Progress saved with different settings is ignored.
    """

    spark: SparkSession = field(repr=False)
    input_path: str
    table: str
    output_dir: str
    rules: RfmConfig = DEFAULT_RULES
    clustering: ClusterConfig = DEFAULT_CLUSTERING
    fields: Sequence[str] | None = None
    single_file: bool = True

    def run(self, *, stop_after: str = JOBS[-1], restart: bool = False) -> DataFrame:
        """Run pending jobs through ``stop_after`` and return row counts per stage. ``restart`` resets progress."""
        finished = {} if restart else self._finished_jobs()
        steps = dict(zip(JOBS, (self._load, self._segment, self._report)))
        self._record(finished)
        for job in JOBS[: JOBS.index(stop_after) + 1]:
            if job in finished:
                logger.info("skipping the finished job %s", job)
                continue
            finished[job] = steps[job]()
            self._record(finished)
        stage_counts = [
            stage for counts in finished.values() for stage in counts.items()
        ]
        return literal_table(self.spark, stage_counts, "stage string, n_rows bigint")

    def _load(self) -> Counts:
        report = load_uploads(
            self.spark, self.input_path, self.table, self.output_dir, self.fields
        )
        totals = report.selectExpr(
            "coalesce(sum(n_lines), 0) AS lines", "coalesce(sum(n_loaded), 0) AS loaded"
        )
        return totals.first().asDict()

    def _segment(self) -> Counts:
        # An in-memory catalog will not contain the table if the load ran in another Spark application.
        ensure_customer_table(self.spark, self.table, self.output_dir)
        records = read_customer_table(self.spark, self.table)
        result = segment_records(
            records,
            self.output_dir,
            self.rules,
            self.clustering,
            single_file=self.single_file,
        )
        return {
            "valid": result.funnel.n_valid,
            "unique": result.funnel.n_unique,
            "clean": result.funnel.n_clean,
            "clustered": result.funnel.n_dated,
            "exported": read_export(self.spark, result.export_path).count(),
        }

    def _report(self) -> Counts:
        path = export_path(self.output_dir, self.single_file)
        report = report_segments(self.spark, path, f"{self.output_dir}/report")
        return {"reported": report["kpis"].first().total_users}

    def _finished_jobs(self) -> dict[str, Counts]:
        path = f"{self.output_dir}/{PROGRESS_FILE}"
        if not files.exists(self.spark, path):
            return {}
        progress = json.loads(files.read_text(self.spark, path))
        return progress["finished"] if progress["settings"] == repr(self) else {}

    def _record(self, finished: dict[str, Counts]) -> None:
        progress = json.dumps({"settings": repr(self), "finished": finished}, indent=2)
        files.write_text(self.spark, f"{self.output_dir}/{PROGRESS_FILE}", progress)
