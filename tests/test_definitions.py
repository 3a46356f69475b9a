"""Check that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql_definition
from tillhouse.definitions import load_sql_definitions
from tillhouse.jobs import JOBS

JOBS_WITH_SQL = sorted(JOBS.keys() & load_sql_definitions().keys())

# Columns whose values cannot be reproduced in SQL. Other tests cover them.
NONDETERMINISTIC_COLUMNS = {
    "document",
    "sales_key",
    "warranty_key",
    "split",
    "probability",
    "prediction",
}


@pytest.fixture(scope="module")
def results(request, spark, shuffling_spark, sources):
    """Submit all selected cases to a thread pool, since query planning dominates runtime on small inputs.

    The "awkward" source has hot keys and runs with broadcast joins disabled to exercise the salted joins.
    """

    def run(job, source):
        session = shuffling_spark if source == "awkward" else spark
        return JOBS[job](session, sources[source]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["source"]): pool.submit(run, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["generated", "awkward", "empty"])
@pytest.mark.parametrize(
    "job", [job for job in JOBS_WITH_SQL if job != "stream_risk_scoring"]
)
def test_job_matches_sql_definition(results, sources, job, source):
    actual = results[job, source].result()
    expected = run_sql_definition(sources[source], job)
    common_columns = [
        name for name in actual.column_names if name in expected.column_names
    ]
    assert common_columns == expected.column_names
    assert set(actual.column_names) - set(common_columns) <= NONDETERMINISTIC_COLUMNS
    assert actual.select(common_columns).schema.types == expected.schema.types
    assert_same_rows(actual.select(common_columns), expected)
