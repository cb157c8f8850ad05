"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run ``funcs`` concurrently, wait for all of them, and raise the first failure in argument order.

    Their Spark jobs inherit the caller's job group, so they are cancelled with it.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to every item concurrently using ``run_parallel``."""
    return run_parallel(spark, *(partial(func, item) for item in items))
