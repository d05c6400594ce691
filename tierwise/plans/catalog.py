"""Registry of predefined queries."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import (
    campaigns,
    clusters,
    ledger,
    predictions,
    quality,
    reports,
    retention,
    runs,
    scores,
    streams,
    updates,
    uploads,
)

_QUERY_MODULES = (
    *(runs, uploads, scores, quality, clusters, reports),
    *(retention, campaigns, updates, ledger, streams, predictions),
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
