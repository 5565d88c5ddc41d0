"""Check that every job with reference SQL returns the same result as that SQL in DuckDB.

Each job runs twice: on the sample tables with default settings, and on the edge-case tables with limits so low
that every join is salted and every group of non-trivial size is split into blocks.
"""

from functools import partial

import pytest

from cohortcast.jobs import JOBS, get_reference_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.session import sample_tables_dir, started_together

# Job options that the reference SQL assumes.
OPTIONS = {"predictions_due": {"as_of": "2024-01-15"}}


@pytest.fixture(scope="module")
def cases(spark, strained, awkward_tables):
    return {
        "sample": (spark, sample_tables_dir("sf0.01")),
        "awkward": (strained, awkward_tables),
    }


@pytest.fixture(scope="module")
def results(request, cases):
    def run_job(name, case):
        return JOBS[name](*cases[case], **OPTIONS.get(name, {})).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with started_together(
        {
            (params["name"], params["case"]): partial(run_job, **params)
            for params in selected
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(name, case, cases, results):
    _, tables_dir = cases[case]
    expected = run_sql(tables_dir, get_reference_sql(JOBS[name]))
    assert expected.num_rows > 0
    assert_same_rows(results[name, case].result(), expected)
