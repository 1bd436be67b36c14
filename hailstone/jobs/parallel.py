"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, names: Sequence[str], action: Callable[[str], Result]
) -> list[Result]:
    """Run ``action`` for each name concurrently, so straggler tasks do not leave executors idle.

    A failure does not cancel the other actions. Once all have finished, any failures are raised
    together as an ``ExceptionGroup``.
    """
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(f"failed: {', '.join(failures)}", list(failures.values()))
    return [future.result() for future in futures.values()]
