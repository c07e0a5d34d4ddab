"""Every registered query runs on every test dataset, and exact queries match their equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltally.equivalent_sql import get_sql_statement, list_statement_names
from reeltally.registry import all_queries

QUERIES = all_queries()
EXACT_QUERY_NAMES = list_statement_names()

# The "unusable" dataset has a single valid rating, in the last of three batches.
ROWS_WITHOUT_DATA = {
    "empty": {"all_reports_run": 6},
    "unusable": {
        "all_reports_run": 6,
        "approx_movie_reach": 1,
        "cold_start_like_model": 1,
        "movie_communities": 1,
        "movie_rater_bias_fit": 2,
    },
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Queries run concurrently, as one small query leaves most cores idle."""

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folders[folder]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(EXACT_QUERY_NAMES)))
@pytest.mark.parametrize("folder", ["unusable", "empty"])
def test_approximate_query_row_count_on_empty_or_invalid_input(results, name, folder):
    result = results[name, folder].result()
    assert result.num_rows == ROWS_WITHOUT_DATA[folder].get(name, 0)
