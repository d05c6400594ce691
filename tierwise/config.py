"""Configuration for business rules and models."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

# Doubles retain half-cent precision up to this amount.
_MAX_AMOUNT = 10**12


@dataclass(frozen=True)
class RfmConfig:
    """Billing period, customer validation rules and RFM scoring thresholds."""

    # Billing period (inclusive). Recency is measured as of the end date.
    start_date: date = date(2016, 6, 1)
    end_date: date = date(2016, 7, 20)
    month_days: int = 30

    # A valid record has one of these gender codes and an age in this range.
    genders: tuple[int, ...] = (1, 2)
    min_age: int = 15
    max_age: int = 80

    # The billing system writes dates like 2016/7/5. Unless this is set, ISO dates (2016-07-05) parse to null.
    iso_dates: bool = False

    # A customer at or above either threshold is an outlier.
    amount_limit: float = 100_000
    times_limit: int = 100

    # Minimum payment count for a repeat customer.
    repeat_times: int = 2

    # Thresholds for scores 5, 4, 3 and 2: maximum days, minimum payments per month and minimum yuan per month.
    recency_limits: tuple[int, int, int, int] = (7, 15, 30, 60)
    frequency_limits: tuple[float, float, float, float] = (5, 3, 2, 1)
    monetary_limits: tuple[float, float, float, float] = (1000, 500, 200, 50)

    # Minimum total score for the high, medium and ordinary value levels.
    level_limits: tuple[int, int, int] = (12, 9, 6)

    def __post_init__(self) -> None:
        if self.end_date < self.start_date:
            raise ValueError(
                f"end date {self.end_date} lies before start date {self.start_date}"
            )
        if not 0 < self.amount_limit <= _MAX_AMOUNT:
            raise ValueError(f"amount_limit must be above 0 and at most {_MAX_AMOUNT}")
        if self.month_days < 1:
            raise ValueError("month_days must be at least 1")
        for name, size, descending in (
            ("recency_limits", 4, False),
            ("frequency_limits", 4, True),
            ("monetary_limits", 4, True),
            ("level_limits", 3, True),
        ):
            thresholds = list(getattr(self, name))
            if len(thresholds) != size or thresholds != sorted(
                thresholds, reverse=descending
            ):
                raise ValueError(f"{name} must hold {size} limits, the strictest first")

    @property
    def period_days(self) -> int:
        """Number of days in the period, including the start and end dates."""
        return (self.end_date - self.start_date).days + 1

    def extended_to(self, end_date: date) -> RfmConfig:
        """Return a copy of this config with the given end date."""
        return replace(self, end_date=end_date)


@dataclass(frozen=True)
class ClusterConfig:
    """K-means hyperparameters. The fit converges once no centroid moves more than ``tolerance``."""

    k: int = 4
    max_iterations: int = 100
    seed: int = 12345
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if self.k < 1 or self.max_iterations < 1:
            raise ValueError("k and max_iterations must be at least 1")


DEFAULT_RULES = RfmConfig()
DEFAULT_CLUSTERING = ClusterConfig()
