"""Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 12


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(action, *args)`` function backed by a thread pool. An action may wait on earlier submissions.

    Exiting the context waits for all actions. If the block raises, their running Spark jobs are cancelled.
    """
    job_tag = f"almoner-{uuid4().hex}"

    def run_with_tag(action: Callable, *args):
        spark.sparkContext.addJobTag(job_tag)
        return action(*args)

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        try:
            # Each action inherits the caller's scratch scope, plus its job group and tags so cancellation propagates.
            yield lambda *call_args: pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_tag),
                *call_args,
            )
        except BaseException:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            raise


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    All actions finish before the first error, if any, is raised.
    """
    with in_background(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
