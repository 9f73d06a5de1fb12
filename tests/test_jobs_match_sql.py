"""Test that each job with a SQL definition returns the same rows as its query on sample, edge-case and empty data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterhouse.definitions import build_definition_query, has_definition
from meterhouse.jobs import discover_jobs
from tests.building import write_source
from tests.comparing import assert_results_equal, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_definition(name)]
CASES = [
    (name, data) for data in ("sample", "awkward", "empty") for name in JOBS_WITH_SQL
]
CASES_WITHOUT_SQL = [(name, "empty") for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def sources(sample_data, awkward_source, tmp_path_factory):
    empty_source = write_source(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_source,
        "empty": empty_source,
    }


@pytest.fixture(scope="module")
def results(spark, sources, request):
    """Yield a future per selected case. Cases run concurrently because query planning dominates on small inputs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data):
        return JOBS[name](spark, sources[data]).toArrow()

    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield {
        (case["name"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_sql_definition(results, sources, name, data):
    expected = run_sql(sources[data], build_definition_query(name))
    assert (
        expected.num_rows > 0 or data != "awkward"
    ), "the awkward fleet doesn't exercise this job"
    assert_results_equal(results[name, data].result(), expected)


@pytest.mark.parametrize(("name", "data"), CASES_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0
