"""Run independent Spark actions concurrently to use otherwise idle cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run all actions to completion and return their results in order.

    If any action fails, raise the first error in argument order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
