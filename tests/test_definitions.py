"""Tests that each query matches its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support.comparing import assert_matches_sql
from tests.support.huge import huge_data_paths
from tickloom.plans.catalog import get_reference_sql, discover_queries
from tickloom.streaming.state import state_defaults

QUERIES_WITH_DEFINITIONS = [
    query for query in discover_queries().values() if get_reference_sql(query)
]


@pytest.fixture(scope="module", params=["sample", "odd-as-if-huge"])
def comparisons(request, spark):
    """Run the selected query comparisons concurrently, since a single small query leaves most cores idle."""
    is_sample = request.param == "sample"
    data_dir = request.getfixturevalue("sample_dir" if is_sample else "odd_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def assert_matches_reference(query):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    with nullcontext() if is_sample else huge_data_paths(spark), state_defaults(
        spark
    ), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(assert_matches_reference, query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_DEFINITIONS)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
