"""Submit independent Spark jobs concurrently so that short jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10


def run_concurrently[R](*jobs: Callable[[], R]) -> list[R]:
    """Run the jobs in a thread pool and return their results in submission order.

    The threads inherit the caller's job group and scheduler pool. If a job fails, its exception is
    raised after the others finish, so no write is left running in the background.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently[T, R](func: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Apply ``func`` to each item concurrently, preserving order; see ``run_concurrently``."""
    return run_concurrently(*(partial(func, item) for item in items))
