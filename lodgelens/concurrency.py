"""Helpers for running independent Spark actions concurrently."""

import functools
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS_KEY = "spark.lodgelens.concurrentActions"


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that jobs can use cores left idle by other jobs.

    Results are returned in input order. Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(_get_max_concurrency(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def get_fit_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the semaphore to hold while fitting a model, shared by the nested suite, fold and class threads."""
    return _slots(_get_max_concurrency(spark))


@functools.cache
def _slots(count: int) -> threading.Semaphore:
    return threading.Semaphore(count)


def _get_max_concurrency(spark: SparkSession) -> int:
    return int(spark.conf.get(CONCURRENT_ACTIONS_KEY, "6"))
