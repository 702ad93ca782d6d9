"""Helpers for running independent Spark actions concurrently to make use of idle executor cores."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently under the caller's job group and tags, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def memoize(action: Callable[[], T]) -> Callable[[], T]:
    """Wrap `action` to run on the first call and cache its result. Concurrent callers block until it is ready."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> T:
        with lock:
            return cached_action()

    return get_result
