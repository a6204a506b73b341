"""Compare each job with its reference SQL, where available, on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closecall.cli import JOBS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir, empty_dir):
    return {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(spark, request, folders):
    """Submit the selected tests' jobs to a thread pool up front, since a single job leaves most cores idle."""

    def run_job(name, folder):
        return JOBS[name](spark, folders[folder]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(3) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, folders, name, folder):
    expected = run_sql(folders[folder], get_reference_sql(name))
    assert expected.num_rows > 0 or folder == "empty"
    assert_same_rows(runs[name, folder].result(), expected)


@pytest.mark.parametrize(
    ("name", "folder"), [(name, "empty") for name in JOBS if name not in JOBS_WITH_SQL]
)
def test_jobs_without_reference_sql_run_on_empty_tables(runs, name, folder):
    values = [row[1:] for row in collect_sorted_rows(runs[name, folder].result())]
    assert values == ([(None, None, 0)] * 3 if name == "sentiment_weight_fit" else [])
