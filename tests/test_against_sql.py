"""Test every job that has a reference SQL query against DuckDB on sample, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tarebook import queries
from tarebook.queries.sql import list_sql_queries, load_sql
from tests.builders import assert_same_rows, connect_duckdb, write_tables

INPUT_DATASETS = ("sample", "awkward", "empty")


def job(name):
    module_infos = pkgutil.iter_modules(queries.__path__, prefix="tarebook.queries.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return next(getattr(module, name) for module in modules if hasattr(module, name))


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, finely_cut, folders):
    """Yield futures for the selected tests' jobs, run in a thread pool because a single job leaves most cores idle."""

    def run_job(inputs, name):
        df = job(name)(finely_cut if inputs == "awkward" else spark, folders[inputs])
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["inputs"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("inputs", INPUT_DATASETS)
def test_job_matches_reference_sql(inputs, name, folders, results):
    expected = connect_duckdb(folders[inputs]).sql(load_sql(name))
    columns, rows = results[inputs, name].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert bool(rows) == (inputs != "empty")
