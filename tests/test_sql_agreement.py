"""Tests that jobs match their reference SQL on realistic, edge-case and empty tables."""

from functools import partial

import pytest

from punctual.plans.catalog import JOBS
from tests.support import (
    assert_same_rows,
    in_parallel,
    run_duckdb_query,
    get_reference_sql,
)

# Flows are excluded because their own tests already compare them with their reference SQL.
JOBS_WITH_REFERENCE_SQL = [
    name
    for name, job in JOBS.items()
    if get_reference_sql(name) and not job.__module__.endswith("flows")
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the jobs for the selected test cases in parallel and yield their futures."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = {
        (case["name"], case["folder"]): partial(
            JOBS[case["name"]], spark, request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    with in_parallel(spark, jobs) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, results, name, folder):
    expected = run_duckdb_query(
        get_reference_sql(name), request.getfixturevalue(folder)
    )
    assert_same_rows(results[name, folder].result(), expected)
    assert expected.num_rows or folder == "empty_dir"
