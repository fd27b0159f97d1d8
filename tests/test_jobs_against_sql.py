"""Compare each deterministic job's output with its DuckDB reference query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.plans.index import all_jobs
from tests.comparison import assert_matches_sql

MAX_CONCURRENT_JOBS = 4


def _get_reference_sql(job) -> str | None:
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [job for job in all_jobs().values() if _get_reference_sql(job)]
JOBS_WITHOUT_SQL = [job for job in all_jobs().values() if not _get_reference_sql(job)]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since jobs on small tables are mostly idle."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, _get_reference_sql(job))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL, ids=lambda job: job.__name__)
def test_job_without_reference_sql_accepts_empty_tables(spark, empty_dir, job):
    expected_row_counts = {"approx_distinct_customers": 1, "compact_lake": 3}
    assert job(spark, empty_dir).toArrow().num_rows == expected_row_counts.get(
        job.__name__, 0
    )
