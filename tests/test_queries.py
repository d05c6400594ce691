"""Tests for named queries on sample, edge-case and empty tables, compared with DuckDB where reference SQL exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparison import assert_matches_sql
from tierwise.plans.catalog import named_queries

QUERIES = named_queries()

# Queries without reference SQL return no rows on empty input, unless they have a fixed row count.
FIXED_ROW_COUNTS = {
    "refine_stored_centres": 4,
    "stream_cluster_learning": 4,
    "approx_active_payers": 368,
}


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    else:
        assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Map each selected case to a future. Checks run concurrently because a single one leaves most cores idle."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(
            check, spark, name, request.getfixturevalue(dataset)
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case",
    [
        (name, dataset)
        for name in QUERIES
        if get_reference_sql(name)
        for dataset in ("sample_dir", "awkward_dir")
    ]
    + [(name, "empty_dir") for name in QUERIES],
    ids="-".join,
)
def test_query(checks, case):
    checks[case].result()
