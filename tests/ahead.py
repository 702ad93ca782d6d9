"""Run the queries of a parametrised test concurrently. On small tables, a single query leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tacholab.cli import get_named_queries


def prefetch_query_results(
    request: pytest.FixtureRequest, test_func: Callable, data_dir: str
) -> dict[str, Future]:
    """Run the query `name` for each selected case of `test_func` and return futures holding its Arrow table or error."""
    spark = request.getfixturevalue("spark")
    queries = get_named_queries()
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }
