"""Submit independent Spark jobs concurrently, so that small ones do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 6,
) -> dict[Item, Result]:
    """Run a job for each distinct item in a thread pool. All finish before any error is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in dict.fromkeys(items)
        }
    return {item: future.result() for item, future in futures.items()}


@contextmanager
def meanwhile(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a job in a background thread. On exit, wait for it and re-raise its exception, if any."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
        yield future
    future.result()
