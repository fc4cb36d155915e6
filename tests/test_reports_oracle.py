"""Every job with result SQL returns the same rows as the SQL."""

import pytest

from tripkit.plans import boundaries, cleaning, curation, enriched, feeds, graphs, nightly, quality_jobs, reports, restatements
from tripkit.plans import sql as result_sql
from tests.compare import assert_same, duck

MODULES = [reports, feeds, cleaning, boundaries, quality_jobs, graphs, nightly, restatements, curation, enriched]
JOBS = {}
for _name in result_sql.names():
    for _m in MODULES:
        if hasattr(_m, _name):
            JOBS[_name] = getattr(_m, _name)
            break


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_every_result_sql_has_a_job():
    assert sorted(JOBS) == result_sql.names()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_result_sql(spark, sf001, con, name):
    df = JOBS[name](spark, sf001)
    assert_same(df, con, result_sql.text(name))


@pytest.mark.parametrize("name", ["trips_per_day", "rides_per_hour"])
def test_ordered_reports(spark, sf001, con, name):
    df = JOBS[name](spark, sf001)
    assert_same(df, con, result_sql.text(name), ordered=True)
