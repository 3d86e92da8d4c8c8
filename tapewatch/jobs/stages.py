"""Run a stage of a scheduled job with a timeout and a single retry."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapewatch.time_limits import CancellationFailedError, run_with_timeout

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 120


@dataclass(frozen=True)
class StageLimits:
    """Per-attempt timeouts, in seconds, for each stage of the daily run."""

    publish: float = 6 * 60
    ingest: float = 10 * 60
    report: float = 10 * 60
    check: float = 5 * 60


DEFAULT_LIMITS = StageLimits()


class StageFailed(RuntimeError):
    """Raised when both attempts at a stage fail. Downstream stages are not started."""


def run_stage[Result](
    spark: SparkSession,
    name: str,
    stage_fn: Callable[[], Result],
    timeout_seconds: float,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Result:
    """Run `stage_fn`, retrying once after an error or timeout. The two attempts never overlap."""
    try:
        return run_with_timeout(spark, timeout_seconds, stage_fn)
    except CancellationFailedError:
        raise
    except Exception:
        log.exception(
            "stage %s failed; retrying in %s seconds", name, retry_delay_seconds
        )
    time.sleep(retry_delay_seconds)
    try:
        return run_with_timeout(spark, timeout_seconds, stage_fn)
    except Exception as error:
        raise StageFailed(f"stage {name} failed twice") from error
