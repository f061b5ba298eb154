"""Compare every job that can be expressed in SQL against its reference query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlens.cli import available_jobs
from cartlens.operators.ordering import SLICE_ROWS_SETTING
from tests.support import assert_rows_equal, run_sql, settings

JOBS = available_jobs()


def _get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def running(request, spark, data_dir, awkward, empty):
    """Yield a source directory and a future per selected job. Small jobs mostly wait, so they run concurrently.

    For the ``awkward`` edge-case dataset, every group of more than seven rows is split into slices.
    """
    source_dir = {"sample": f"{data_dir}/sf0.01", "awkward": awkward, "empty": empty}[
        request.param
    ]
    slice_rows = "7" if source_dir == awkward else "0"
    selected_jobs = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )

    def run_job(name):
        return JOBS[name](spark, source_dir).toArrow()

    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}), ThreadPoolExecutor(
        5
    ) as pool:
        yield source_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(_get_reference_sql, JOBS)))
def test_job_matches_reference_sql(running, empty, name):
    source_dir, futures = running
    actual = futures[name].result()
    expected = run_sql(source_dir, _get_reference_sql(name))
    assert expected.num_rows > 0 or source_dir == empty
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_rows_equal(actual, expected)
