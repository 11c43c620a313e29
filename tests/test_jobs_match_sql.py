"""Check that every job with a DuckDB reference query matches its result on typical and edge-case data."""

import importlib
import importlib.util

import pytest

from shoptally.plans.catalogue import all_jobs
from tests.compare import assert_matches_sql, run_checks_concurrently


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, awkward_dir):
    def check_job(name, tables):
        input_dir = {"captured": data_dir, "awkward": awkward_dir}[tables]
        assert_matches_sql(
            JOBS[name](spark, input_dir), input_dir, get_reference_sql(JOBS[name])
        )

    yield from run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("tables", ["captured", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, request, name, tables):
    outcomes[request.node].result()
