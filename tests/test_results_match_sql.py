"""Tests that each job with a DuckDB reference query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from fieldlake.operators.skew import HOT_KEY_ROWS_SETTING
from fieldlake.plans.registry import JOBS
from tests.helpers import assert_matches_sql, configured


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL_BY_JOB = {
    name: get_reference_sql(job) for name, job in JOBS.items() if get_reference_sql(job)
}

# For the edge-case dataset, also force hot-key splitting and use a non-UTC session time zone.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        HOT_KEY_ROWS_SETTING: "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    },
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Run the selected jobs' comparisons concurrently, since query planning dominates runtime."""
    input_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = {test.callspec.params["job"] for test in tests}

    def assert_job_matches_sql(name):
        assert_matches_sql(
            JOBS[name](spark, input_dir), input_dir, REFERENCE_SQL_BY_JOB[name]
        )

    with configured(spark, SETTINGS[request.param]), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, name)
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_result_matches_sql(comparisons, job):
    comparisons[job].result()
