"""RFM feature scaling and nearest-centre cluster assignment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierwise.operators.frames import as_scalar_subquery
from tierwise.operators.scoring import METRICS

COORDINATES = ("r_norm", "f_norm", "m_norm")

Point = tuple[float, float, float]

# Scaled value used for a constant metric.
_MIDPOINT = 0.5


@dataclass(frozen=True)
class RfmScaler:
    """Min-max scaler that maps R, F and M to [0, 1]. Values outside the fitted range are not clipped."""

    lows: Point
    highs: Point

    @classmethod
    def fit(cls, customers: DataFrame) -> RfmScaler:
        """Fit the scaler to ``customers``. If the input is empty, every metric is treated as constant."""
        bound_exprs = [
            f"double(coalesce({agg_func}({metric}), 0))"
            for agg_func in ("min", "max")
            for metric in METRICS
        ]
        bounds = tuple(customers.selectExpr(*bound_exprs).first())
        return cls(bounds[: len(METRICS)], bounds[len(METRICS) :])

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add the scaled R, F and M columns."""
        scaled_exprs = [
            f"{_min_max_scale_sql(metric, f'{low!r}D', f'{high!r}D')} AS {name}"
            for name, metric, low, high in zip(
                COORDINATES, METRICS, self.lows, self.highs
            )
        ]
        return customers.selectExpr("*", *scaled_exprs)

    def point(self, metrics: Sequence[float]) -> Point:
        """Scale a single set of R, F and M values."""
        bounds = zip(metrics, self.lows, self.highs)
        return tuple(
            _MIDPOINT if low == high else (value - low) / (high - low)
            for value, low, high in bounds
        )


def scaled_features(customers: DataFrame) -> DataFrame:
    """Return each customer's R, F and M as z-scores and as min-max scaled values.

    Min-max scaling gives the same result on a z-score as on the raw metric, so one pass computes all statistics.
    """
    statistics = customers.selectExpr(
        *[
            f"{agg_func}({m}) AS {agg_func}_{m}"
            for m in METRICS
            for agg_func in ("min", "max", "avg", "std")
        ]
    )
    z_scores = [
        f"if(s.min_{m} = s.max_{m}, 0, ({m} - s.avg_{m}) / s.std_{m}) AS {m.lower()}_z"
        for m in METRICS
    ]
    scaled_exprs = [
        f"{_min_max_scale_sql(m, f's.min_{m}', f's.max_{m}')} AS {name}"
        for name, m in zip(COORDINATES, METRICS)
    ]
    return customers.withColumn("s", as_scalar_subquery(statistics)).selectExpr(
        "user_id", *z_scores, *scaled_exprs
    )


def as_sql(point: Sequence[float]) -> list[str]:
    """Format a point's coordinates as full-precision SQL double literals."""
    return [f"{float(value)!r}D" for value in point]


def squared_distance(centre: Sequence[str]) -> str:
    """Build SQL for the squared Euclidean distance from a row's scaled features to a centre given as SQL expressions."""
    return " + ".join(
        f"({name} - {value}) * ({name} - {value})"
        for name, value in zip(COORDINATES, centre)
    )


def with_nearest_centre(
    points: DataFrame, centres: Sequence[Sequence[str]]
) -> DataFrame:
    """Add the nearest centre's ``cluster_label`` and ``squared_distance``, breaking ties by lowest label."""
    distance_cols = [f"_distance_{label}" for label in range(len(centres))]
    when_clauses = " ".join(
        f"WHEN {name} THEN {label}" for label, name in enumerate(distance_cols)
    )
    return (
        points.selectExpr(
            "*",
            *[
                f"{squared_distance(centre)} AS {name}"
                for name, centre in zip(distance_cols, centres)
            ],
        )
        .selectExpr(
            "*", f"least({', '.join(distance_cols)}, double('inf')) AS squared_distance"
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(distance_cols)})",
            f"CASE squared_distance {when_clauses} END AS cluster_label",
        )
    )


def _min_max_scale_sql(value: str, low: str, high: str) -> str:
    return f"coalesce(try_divide({value} - {low}, {high} - {low}), {_MIDPOINT}D)"
