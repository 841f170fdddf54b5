"""Check every job that has a reference SQL query against that query's result in DuckDB."""

import pytest

from marketlake.expected import load_expected_sql
from tests.messy import make_messy_tables
from tests.support import (
    SMALL_GROUP_SETTINGS,
    assert_matches_sql,
    make_source,
    run_jobs,
)

EXPECTED = load_expected_sql()

# A single NaN price would propagate through these jobs' aggregates, so they get finite prices.
_PRICE_TOTAL_JOBS = {"price_stats", "clean_items_summary", "validated_sales_summary"}


@pytest.fixture(scope="module", params=["generated", "messy", "empty"])
def runs(request, spark, data_dir, tmp_path_factory):
    """Run the selected jobs on one kind of input and return their sources and results.

    On the messy tables, any group of more than three rows counts as oversized.
    """
    tests = [test for test in request.session.items if "runs" in test.fixturenames]
    job_names = {test.callspec.params["name"] for test in tests}
    base_dir = tmp_path_factory.mktemp(request.param)
    session = spark.newSession()
    if request.param == "messy":
        for setting, value in SMALL_GROUP_SETTINGS.items():
            session.conf.set(setting, value)
        finite_source, non_finite_source = (
            make_source(base_dir, **make_messy_tables(1, non_finite))
            for non_finite in (False, True)
        )
        sources = {
            name: finite_source if name in _PRICE_TOTAL_JOBS else non_finite_source
            for name in job_names
        }
    else:
        source = (
            make_source(base_dir) if request.param == "empty" else data_dir / "sf0.01"
        )
        sources = dict.fromkeys(job_names, source)
    return sources, run_jobs(session, sources)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_reference_sql(runs, name):
    sources, results = runs
    assert_matches_sql(results[name].result(), sources[name], EXPECTED[name])
