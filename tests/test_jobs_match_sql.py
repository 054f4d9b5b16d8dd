"""Tests that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.jobs import JOBS
from fleetlens.sql import load_sql
from tests.support import assert_same_rows, connect_duckdb

JOBS_WITH_SQL = [name for name in JOBS if load_sql(name)]


@pytest.fixture(scope="module", params=["awkward_fleet", "fleet"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, source, request):
    """Yield a (columns, rows) future per selected job. Jobs run concurrently to use all cores."""

    def run_job(name):
        result_df = JOBS[name](spark, source)
        return result_df.columns, result_df.collect()

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(source, results, name):
    columns, rows = results[name].result()
    cursor = connect_duckdb(source).execute(load_sql(name))
    expected = cursor.fetchall()
    assert expected, "the tables do not exercise this job"
    assert columns == [column[0] for column in cursor.description]
    assert_same_rows(rows, expected)
