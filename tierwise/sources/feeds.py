"""Split a stored feed into batches by arrival order."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame


class Batch(NamedTuple):
    """The rows of a feed that arrived after the previous batch, up to and including ``until``."""

    rows: DataFrame
    until: datetime | int


def split_by_arrival(
    feed: DataFrame, num_batches: int, arrival_column: str = "logged_at"
) -> list[Batch]:
    """Split a feed into equal-width ranges of a timestamp or numeric column. An empty feed yields no batches."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    min_arrival, max_arrival = feed.selectExpr(
        f"min({arrival_column})", f"max({arrival_column})"
    ).first()
    if min_arrival is None:
        return []
    batches, remaining = [], feed
    for batch_number in range(1, num_batches + 1):
        upper_bound = (
            min_arrival + (max_arrival - min_arrival) * batch_number // num_batches
        )
        batches.append(
            Batch(remaining.filter(f"{arrival_column} <= '{upper_bound}'"), upper_bound)
        )
        remaining = feed.filter(f"{arrival_column} > '{upper_bound}'")
    return batches
