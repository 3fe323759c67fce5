"""Compare each exact-result job with its reference SQL, or with the page model for HTML jobs."""

import importlib
import pkgutil
from functools import partial

import pytest

import shelfpulse
from shelfpulse.jobs import get_all_jobs
from tests import page_results
from tests.support import assert_same_rows, records, run_sql, run_concurrently

JOBS = get_all_jobs()
PACKAGES = {job.__module__.split(".")[1] for job in JOBS.values()}
SQL_BY_JOB = {
    name.removesuffix("_SQL").lower(): sql
    for module in pkgutil.walk_packages(shelfpulse.__path__, "shelfpulse.")
    if module.name.endswith("_sql") and module.name.split(".")[1] in PACKAGES
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.endswith("_SQL")
}
EXACT_RESULT_JOBS = [
    name for name in JOBS if name in SQL_BY_JOB or hasattr(page_results, name)
]


@pytest.fixture(
    scope="module",
    params=[("spark", "sample"), ("as_if_huge", "awkward"), ("spark", "empty")],
    ids=lambda param: param[1],
)
def results(request):
    session, source_dir = map(request.getfixturevalue, request.param)

    def run_job(name: str) -> list[dict]:
        return records(JOBS[name](session, source_dir))

    return source_dir, run_concurrently(
        {name: partial(run_job, name) for name in EXACT_RESULT_JOBS}
    )


@pytest.mark.parametrize("name", EXACT_RESULT_JOBS)
def test_job_result_matches_reference(results, name):
    source_dir, futures = results
    expected = (
        run_sql(source_dir, SQL_BY_JOB[name])
        if name in SQL_BY_JOB
        else getattr(page_results, name)(source_dir)
    )
    assert_same_rows(futures[name].result(), expected)


def test_every_reference_query_has_a_job():
    assert set(SQL_BY_JOB) <= set(JOBS)
