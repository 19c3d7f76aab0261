"""Tests that every job with a reference SQL query matches that query's result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ledger_risk.cli import JOBS
from ledger_risk.runtime import session_settings
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_jobs, run_sql

# Maps each case to its data fixture name and Spark config overrides.
CASES = {
    "realistic": ("sample_dir", {}),
    "awkward, as if huge": ("awkward_dir", LARGE_SCALE_CONF),
    "empty": ("empty_dir", {}),
}


def get_reference_sql(job_name: str) -> str | None:
    module = JOBS[job_name].__module__ + "_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def get_column_tolerances(job_name: str, data_dir: str) -> dict[str, float]:
    """Return the per-column tolerances for comparing a job's output.

    Rounding can break ties between accounts, and each broken tie shifts ROC AUC by 0.5 / pairs.
    """
    if job_name != "feature_separation":
        return {}
    pairs_expr = "sum(fraudster) * sum(1 - fraudster) AS pairs"
    [train] = run_sql(
        f"SELECT {pairs_expr} FROM account_labels WHERE split_name = 'train'", data_dir
    )
    return {"roc_auc": 2 / (train["pairs"] or 1)}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Run the selected jobs concurrently, which is several times faster than sequentially."""
    fixture_name, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    jobs = dict.fromkeys(JOBS[test.callspec.params["name"]] for test in selected_tests)
    with session_settings(spark, settings):
        return request.param, data_dir, run_jobs(spark, data_dir, jobs)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(case, name):
    case_name, data_dir, futures = case
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected or case_name == "empty"
    assert_same_rows(
        futures[name].result().to_pylist(),
        expected,
        get_column_tolerances(name, data_dir),
    )
