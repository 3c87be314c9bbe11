"""Compare each SQL-expressible query with its DuckDB reference result on typical, edge-case and empty datasets."""

import pytest

from shelflake.plans.segmentation import TooFewPointsError
from shelflake.queries import gold
from tests.compare import assert_same_rows, run_sql
from tests.results import SQL_BY_QUERY, Results


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def results(request, spark):
    selected_tests = {item.name for item in request.session.items}
    selected_queries = [
        query
        for query in SQL_BY_QUERY
        if f"test_equal_results[{request.param}-{query.__name__}]" in selected_tests
    ]
    with Results(
        spark, request.getfixturevalue(f"{request.param}_dir"), selected_queries
    ) as results:
        yield results


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_equal_results(results, query, empty_dir):
    if query is gold.gold_full_publish and results.data_dir == empty_dir:
        with pytest.raises(TooFewPointsError):
            results[query]
    else:
        assert_same_rows(results[query], run_sql(SQL_BY_QUERY[query], results.data_dir))
