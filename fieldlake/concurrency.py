"""Run independent job steps concurrently, since a single small step underutilizes the cluster.

Each step inherits the caller's job group and scratch scope. If any steps fail, the first error is
raised after all steps have finished.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results in input order."""
    with meanwhile(spark, *steps) as futures:
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, *steps: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run the steps in background threads, yield their futures and wait for them on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
        yield futures
    for future in futures:
        future.result()
