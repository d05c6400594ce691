"""Money and shares.

Amounts are added up as whole cents. Integer sums are exact, so totals, ties and thresholds come out
the same however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as sf


def round_to_cent(value: Column) -> Column:
    """Round a non-negative double half up to two decimals, as it is written: 49.995 gives 50.

    Equal to ``round(value, 2)``, without that function's detour through text for every row.
    """
    below = sf.floor(value * 100)
    return (below + (value >= (below + 0.5) / 100).cast("double")) / 100


def to_cents(amount: Column) -> Column:
    """An amount with at most two decimals as a whole number of cents."""
    return sf.rint(amount.cast("double") * 100).cast("bigint")


def percent(part: Column, whole: Column) -> Column:
    """``part`` as a share of ``whole`` from 0 to 100; null if the whole is 0."""
    return sf.try_divide(part * 100.0, whole)
