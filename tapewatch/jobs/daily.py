"""The daily pipeline: publish the feed, ingest it, rebuild the reports, then run data quality checks."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tapewatch.functions.measures import CLEAN, TRADE_LEVELS, TRADER_BANDS
from tapewatch.jobs.publishing import publish_feed
from tapewatch.jobs.reporting import (
    STAGING_VIEW,
    CheckResults,
    Reports,
    build_reports,
    check_trades,
)
from tapewatch.jobs.stages import (
    DEFAULT_LIMITS,
    RETRY_DELAY_SECONDS,
    StageLimits,
    run_stage,
)
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS, Thresholds
from tapewatch.sources.topics import Topic
from tapewatch.sources.warehouse import Warehouse
from tapewatch.streaming.ingest import ingest_topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """Outputs of a daily run that completed all stages."""

    warehouse: Warehouse
    reports: Reports
    checks: CheckResults

    @property
    def succeeded(self) -> bool:
        """Whether all data quality checks passed. A failed check does not roll back the reports."""
        return not self.checks.failed

    def summary(self) -> DataFrame:
        """Return row counts per table, risk level and band, and failure counts per check, including zeros."""
        tables = {**self.warehouse.fact_tables(), STAGING_VIEW: self.reports.staged}
        sections = [
            *[
                df.selectExpr("'table'", f"'{name}'", "count(*)")
                for name, df in tables.items()
            ],
            _count_by_category(
                "trade_level", self.reports.flagged_trades, "risk_level", TRADE_LEVELS
            ),
            _count_by_category(
                "trader_label",
                self.reports.trader_risk,
                "trader_risk_label",
                [*TRADER_BANDS, CLEAN],
            ),
            self.checks.report.selectExpr(
                "'check'", "check_name || ':' || column_name", "failures"
            ),
        ]
        return reduce(DataFrame.union, sections).toDF("section", "item", "amount")


def run_daily(
    feed: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    runs: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    timeouts: StageLimits = DEFAULT_LIMITS,
) -> DailyRunResult:
    """Run the four stages in order, retrying each once on failure or timeout before raising `StageFailed`.

    Retries do not duplicate rows, except that a partially published feed may be resent to the broker.
    """

    def run_with_retry[Result](name: str, stage_fn: Callable[[], Result]) -> Result:
        return run_stage(
            warehouse.spark,
            name,
            stage_fn,
            getattr(timeouts, name),
            retry_delay_seconds,
        )

    run_with_retry("publish", lambda: publish_feed(feed, topic))
    run_with_retry("ingest", lambda: ingest_topic(topic, warehouse, runs, thresholds))
    reports = run_with_retry("report", lambda: build_reports(warehouse))
    result = DailyRunResult(
        warehouse, reports, run_with_retry("check", lambda: check_trades(warehouse))
    )
    if result.succeeded:
        log.info("daily run succeeded")
    else:
        log.error("daily run failed the checks %s", ", ".join(result.checks.failed))
    return result


def _count_by_category(
    section: str, report: DataFrame, column: str, categories: Iterable[str]
) -> DataFrame:
    counts = [
        struct(lit(category), count_if(col(column) == category))
        for category in categories
    ]
    return report.agg(array(*counts).alias("counts")).select(
        lit(section), inline("counts")
    )
