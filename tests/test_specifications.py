"""Test queries against their reference SQL, where available, on sample, edge-case and empty data."""

import pytest

from tests.compare import assert_matches_sql
from tests.overlap import run_cases_concurrently
from tickfold.catalog import get_queries, get_reference_sql
from tickfold.sources.dataset import BATCH_BYTES_SETTING

QUERIES_WITH_SQL = {
    name: query for name, query in get_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark):
    """Run the SQL comparisons on one dataset, with streams reading one file per micro-batch."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare(name):
        session = spark.newSession()
        query = QUERIES_WITH_SQL[name]
        session.conf.set(BATCH_BYTES_SETTING, "1")
        assert_matches_sql(query(session, data_dir), get_reference_sql(query), data_dir)

    yield from run_cases_concurrently(request, compare, comparisons=request.param)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
