"""Compare each query that has a SQL equivalent with DuckDB on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from tests.comparison import QUERIES_WITH_SQL, assert_matches_sql

# Simulate large inputs for the edge-case ("awkward") dataset: salt hot keys and disable
# automatic broadcast joins.
LARGE_DATA_CONFIG = {
    ROWS_PER_TASK_SETTING: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONFIG.items():
        large_data_session.conf.set(key, value)

    def run_comparison(query_name: str, session, source_dir: str) -> None:
        query, sql = QUERIES_WITH_SQL[query_name]
        assert_matches_sql(query(session, source_dir), sql, source_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["source"]): pool.submit(
            run_comparison,
            case["name"],
            large_data_session if case["source"] == "awkward" else spark,
            request.getfixturevalue(case["source"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, source):
    comparisons[name, source].result()
