"""Helpers for shipping code to executors and submitting Spark jobs concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's code by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent jobs concurrently, so small ones do not leave the cluster idle.

    Returns their results in order. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
