"""Enforce timeouts so that a hung stage fails and can be retried."""

import time
import uuid
from collections.abc import Callable
from concurrent.futures import Future
from contextvars import ContextVar

from pyspark import InheritableThread
from pyspark.sql import SparkSession

# How long a timed-out worker has to exit once cancellation of its Spark jobs begins.
GRACE_SECONDS = 60

_deadline: ContextVar[float] = ContextVar("deadline", default=float("inf"))


class CancellationFailedError(RuntimeError):
    """A timed-out operation could not be cancelled. It cannot publish output, but must not be retried."""


def check_deadline() -> None:
    """Raise `TimeoutError` if the caller's deadline has passed. Every step calls this before publishing output."""
    if time.monotonic() >= _deadline.get():
        raise TimeoutError("the time limit has passed")


def run_with_timeout[Result](
    spark: SparkSession, timeout_seconds: float, func: Callable[[], Result]
) -> Result:
    """Return the result of `func`, or cancel its Spark jobs after `timeout_seconds` and raise `TimeoutError`."""
    sc = spark.sparkContext
    job_tag = f"tapewatch-{uuid.uuid4().hex}"
    deadline = time.monotonic() + timeout_seconds
    future: Future[Result] = Future()

    def run_worker() -> None:
        _deadline.set(deadline)
        try:
            sc.addJobTag(job_tag)
            sc.setInterruptOnCancel(True)
            future.set_result(func())
        except BaseException as error:
            future.set_exception(error)

    worker = InheritableThread(run_worker, session=spark, daemon=True)
    worker.start()
    worker.join(timeout_seconds)
    if future.done():
        return future.result()
    while worker.is_alive():
        if time.monotonic() > deadline + GRACE_SECONDS:
            raise CancellationFailedError(
                f"still running {GRACE_SECONDS} seconds after its limit of {timeout_seconds}"
            )
        sc.cancelJobsWithTag(job_tag)
        worker.join(0.1)
    raise TimeoutError(f"ended at its limit of {timeout_seconds} seconds")
