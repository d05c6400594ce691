"""Update cluster centres incrementally using mini-batch k-means with exponential time decay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import dist
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators.scaling import COORDINATES, Point, as_sql, with_nearest_centre
from tierwise.operators.segments import SegmentModel
from tierwise.operators.updates import compute_update_metrics
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.literals import literal_table
from tierwise.streaming.runner import start_foreach_batch, ensure_checkpoint

_SCHEMA = (
    "cluster_label int, cluster_cn_label string, centre_r double, centre_f double, centre_m double, "
    "weight double, n_updates bigint, drift double, as_of date"
)


class _Centre(NamedTuple):
    """A row of the ``centres`` table. ``weight`` is the cluster's record count, decayed to the ``as_of`` date."""

    cluster_label: int
    cluster_cn_label: str
    centre_r: float
    centre_f: float
    centre_m: float
    weight: float
    n_updates: int
    drift: float
    as_of: date

    @property
    def point(self) -> Point:
        return self.centre_r, self.centre_f, self.centre_m


def start(
    updates: DataFrame,
    model: SegmentModel,
    customers: DataFrame,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    half_life_days: float = 30,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that writes a new version of the ``centres`` table after each micro-batch of updates.

    Centres are initialised from the model and weighted by their number of ``customers`` with a pay date. Each record
    is assigned to its nearest centre, which is recomputed as the weighted mean of its previous position and the new
    records. A record's weight halves every ``half_life_days`` after its change date, so late-arriving records have
    less influence. Feature scaling is not refitted.
    """
    spark = updates.sparkSession
    checkpoint_dir = ensure_checkpoint(
        spark, output_dir, "centres", rules, model, half_life_days
    )
    table = _get_centres_table(spark, output_dir)
    if table.last_version() is None:
        cluster_sizes = dict(
            model.assign(customers).groupBy("cluster_label").count().collect()
        )
        initial_centres = [
            _Centre(
                label,
                name,
                *centre,
                float(cluster_sizes.get(label, 0)),
                0,
                0.0,
                rules.end_date,
            )
            for label, (name, centre) in enumerate(zip(model.names, model.centres))
        ]
        table.replace(0, literal_table(spark, initial_centres, _SCHEMA).coalesce(1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        centres = sorted(_Centre(*row) for row in table.read(batch_id).collect())
        daily_stats = sorted(
            with_nearest_centre(
                model.scaling.apply(batch_df),
                [as_sql(centre.point) for centre in centres],
            )
            .groupBy("cluster_label", "changed_on")
            .agg(
                sf.count("*").alias("records"),
                sf.array(*map(sf.avg, COORDINATES)).alias("mean"),
            )
            .collect()
        )
        as_of = max([centres[0].as_of, *[row.changed_on for row in daily_stats]])
        new_centres = [
            _update_centre(centre, initial_point, daily_stats, as_of, half_life_days)
            for centre, initial_point in zip(centres, model.centres)
        ]
        table.replace(
            batch_id + 1, literal_table(spark, new_centres, _SCHEMA).coalesce(1)
        )

    return [
        start_foreach_batch(
            compute_update_metrics(updates, rules).dropDuplicates(["update_id"]),
            process_batch,
            checkpoint_dir,
            every,
        )
    ]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest centres with their weight, update count and ``drift`` from their initial position."""
    return _get_centres_table(spark, output_dir).read()


def _update_centre(
    centre: _Centre,
    initial_point: Point,
    daily_stats: Sequence[Row],
    as_of: date,
    half_life_days: float,
) -> _Centre:
    cluster_stats = [
        (row.mean, row.records, row.changed_on)
        for row in daily_stats
        if row.cluster_label == centre.cluster_label
    ]
    points, counts, dates = zip(
        (centre.point, centre.weight, centre.as_of), *cluster_stats
    )
    weights = [
        count * 0.5 ** ((as_of - day).days / half_life_days)
        for count, day in zip(counts, dates)
    ]
    point = (
        np.average(points, axis=0, weights=weights).tolist()
        if any(weights[1:])
        else centre.point
    )
    n_updates = centre.n_updates + sum(counts[1:])
    return _Centre(
        *centre[:2], *point, sum(weights), n_updates, dist(point, initial_point), as_of
    )


def _get_centres_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/centres", _SCHEMA, "cluster_label")
