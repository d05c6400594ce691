"""Fit, persist and apply the customer segmentation model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_CLUSTERING, ClusterConfig
from tierwise.functions.lookups import lookup_name
from tierwise.functions.structs import unpack_once
from tierwise.labels import CLUSTER_NAMES_BY_NUMBER, CLUSTER_NAMES_BY_RANK
from tierwise.operators import kmeans
from tierwise.operators.scaling import (
    COORDINATES,
    Point,
    RfmScaler,
    as_sql,
    with_nearest_centre,
)
from tierwise.operators.scoring import is_reportable
from tierwise.sources import files
from tierwise.sources.schemas import SEGMENT_COLUMNS

CENTRE_COLUMNS = ("centre_r", "centre_f", "centre_m")

# The cluster centres currently in use, as scaled (R, F, M), indexed by cluster label.
STORED_CENTRES = (
    (0.09, 0.31, 0.26),
    (0.33, 0.017, 0.002),
    (0.11, 0.034, 0.006),
    (0.72, 0.013, 0.001),
)

_MODEL_FILE = "segment_model.json"


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler and named cluster centres. Inference is a projection, so it supports batch and streaming."""

    scaling: RfmScaler
    centres: tuple[Point, ...]
    names: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        config: ClusterConfig = DEFAULT_CLUSTERING,
        *,
        name_by_rank: bool = True,
        output_dir: str | None = None,
    ) -> SegmentModel:
        """Fit the scaler and k-means on customers with a payment date, naming clusters by value rank or by label."""
        with kmeans.points_of(customers, output_dir=output_dir) as points:
            centres = kmeans.fit(points, config).centres
        return cls(
            points.scaling,
            centres,
            names_by_rank(centres) if name_by_rank else names_by_number(centres),
        )

    @classmethod
    def with_stored_centres(cls, customers: DataFrame) -> SegmentModel:
        """Build a model from ``STORED_CENTRES``, fitting only the scaler on customers with a payment date."""
        return cls(RfmScaler.fit(customers), STORED_CENTRES, CLUSTER_NAMES_BY_NUMBER)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SegmentModel:
        """Load the model from ``model_dir``."""
        params = json.loads(files.read_text(spark, f"{model_dir}/{_MODEL_FILE}"))
        scaler = RfmScaler(
            tuple(params["scaling"]["lows"]), tuple(params["scaling"]["highs"])
        )
        return cls(scaler, tuple(map(tuple, params["centres"])), tuple(params["names"]))

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether a saved model exists in ``model_dir``."""
        return files.exists(spark, f"{model_dir}/{_MODEL_FILE}")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any previous version."""
        files.write_text(
            spark,
            f"{model_dir}/{_MODEL_FILE}",
            json.dumps(asdict(self), ensure_ascii=False, indent=2),
        )

    def refined(
        self,
        customers: DataFrame,
        config: ClusterConfig = DEFAULT_CLUSTERING,
        output_dir: str | None = None,
    ) -> SegmentModel:
        """Return a model refitted on customers with a payment date, warm-starting from the current centres.

        The scaler, cluster labels and cluster names are unchanged.
        """
        if not self.centres:
            return self
        with kmeans.points_of(customers, self.scaling, output_dir) as points:
            return replace(
                self, centres=kmeans.refine(points, self.centres, config).centres
            )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add each customer's scaled features and the label, name and coordinates of the nearest centre.

        Returns an empty DataFrame if the model has no centres.
        """
        if not self.centres:
            return SegmentModel(
                self.scaling, STORED_CENTRES, CLUSTER_NAMES_BY_NUMBER
            ).assign(customers.filter("false"))
        centre_exprs = [
            f"array({', '.join(as_sql(axis_values))})[cluster_label] AS {name}"
            for name, axis_values in zip(CENTRE_COLUMNS, zip(*self.centres))
        ]
        return (
            with_nearest_centre(
                self.scaling.apply(customers), list(map(as_sql, self.centres))
            )
            .select(
                *customers.columns,
                *COORDINATES,
                unpack_once(sf.struct("cluster_label")),
            )
            .withColumn(
                "cluster_cn_label",
                lookup_name(sf.col("cluster_label"), dict(enumerate(self.names))),
            )
            .selectExpr("*", *centre_exprs)
        )

    def segment(self, scored: DataFrame) -> DataFrame:
        """Assign reportable scored customers to clusters and select ``SEGMENT_COLUMNS``."""
        return self.assign(scored.filter(is_reportable())).select(*SEGMENT_COLUMNS)


def names_by_number(centres: Sequence[Point]) -> tuple[str, ...]:
    """Return the fixed name for each cluster label. Clusters beyond the fourth reuse the last name."""
    return tuple(
        _name_at_index(CLUSTER_NAMES_BY_NUMBER, label) for label in range(len(centres))
    )


def names_by_rank(centres: Sequence[Point]) -> tuple[str, ...]:
    """Name clusters by ranking their centres on descending ``kmeans.merit``, breaking ties by lowest label."""
    ranking = sorted(
        range(len(centres)), key=lambda label: -kmeans.merit(centres[label])
    )
    return tuple(
        _name_at_index(CLUSTER_NAMES_BY_RANK, ranking.index(label))
        for label in range(len(centres))
    )


def _name_at_index(names: Sequence[str], index: int) -> str:
    return names[min(index, len(names) - 1)]
