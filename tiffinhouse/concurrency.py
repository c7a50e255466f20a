"""Run independent Spark jobs concurrently so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit[T](pool: Executor, spark: SparkSession, task: Callable[[], T]) -> Future[T]:
    """Submit `task` to `pool` under the caller's job group so that cancellation propagates to it."""
    inherit_properties = inheritable_thread_target(spark)
    return pool.submit(
        inherit_properties(task) if callable(inherit_properties) else task
    )


def run_concurrently[T](
    spark: SparkSession, tasks: Sequence[Callable[[], T]]
) -> list[T]:
    """Run tasks concurrently and wait for all to finish, then return their results or raise the first failure."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [submit(pool, spark, task) for task in tasks]
    return [future.result() for future in futures]
