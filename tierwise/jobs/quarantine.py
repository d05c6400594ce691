"""Quarantine malformed lines and rejected records so they can be corrected at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import quality
from tierwise.sources import customer_csv
from tierwise.sources.outputs import publish


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return ``malformed_lines``: the location, raw text and error of each line that fails to parse."""
    parsed = customer_csv.parse_lines(lines).filter("is_data").drop("is_data")
    return publish(customer_csv.malformed_lines(parsed), output_dir, "malformed_lines")


def quarantine_records(
    records: DataFrame, output_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Publish ``removed_records`` with their rejection reasons, and return the record count per outcome."""
    rejected = quality.with_outcome(records, rules).filter(
        sf.col("outcome") != quality.KEPT
    )
    return quality.outcome_breakdown(
        publish(rejected, output_dir, "removed_records"), records.count()
    )
