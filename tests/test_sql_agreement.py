"""Every job with a reference SQL query must match that query's result in DuckDB."""

import importlib
import importlib.util

import pytest

from fieldclock.catalog import all_jobs
from tests.support import assert_same_rows, run_sql

JOBS = all_jobs()


def get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(get_job_sql(name), data_dir)
    assert expected.num_rows or tables == "empty"
    assert_same_rows(JOBS[name](spark, data_dir), expected)
