"""Fault-injection drills: verify that ingestion and reporting recover from restarts, failures and timeouts.

The drills run against the configured storage.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from tapewatch.jobs.reporting import MODELS, Reports, build_reports
from tapewatch.jobs.stages import DEFAULT_LIMITS, StageFailed, run_stage
from tapewatch.sources.epochs import Epoch, EpochTable
from tapewatch.sources.warehouse import Warehouse
from tapewatch.streaming.ingest import ingest_deliveries
from tapewatch.streaming.replay import replay
from tapewatch.time_limits import run_with_timeout

_INJECTED_FAILURE_MESSAGE = "planned failure of the recovery drill"


class DrillFailed(RuntimeError):
    """Raised when an injected failure or stall does not occur, making the drill inconclusive."""


class _UnavailableTable(EpochTable):
    def append(self, df: DataFrame, epoch: Epoch) -> DataFrame:
        raise OSError(_INJECTED_FAILURE_MESSAGE)


class _FaultyWarehouse(Warehouse):
    """A warehouse that injects the SQL expression `fault_expr` into one task of every report write."""

    def __init__(self, warehouse: Warehouse, fault_expr: str):
        super().__init__(warehouse.spark, warehouse.root)
        self._fault = fault_expr
        self.writes_begun = 0

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        self.writes_begun += 1
        fault_df = (
            self.spark.range(1).where(f"string({self._fault}) = string(id)").drop("id")
        )
        return super().publish(name, df.unionByName(fault_df, allowMissingColumns=True))


def run_recovery_drill(
    messages: DataFrame, runs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Ingest stored messages into a scratch warehouse with injected failures, and return `count_rows_by_batch`.

    Batches are ingested in two halves, with the job stopped in between. For each half, the job first
    fails between a batch's table writes and is restarted. A final run verifies that nothing new is ingested.
    """
    faulty_warehouse = Warehouse(warehouse.spark, warehouse.root)
    cleaned_table = warehouse.cleaned_trades
    faulty_warehouse.cleaned_trades = _UnavailableTable(
        cleaned_table.spark, cleaned_table.path, cleaned_table.layout
    )
    with replay(messages) as source:
        for arrivals in (
            islice(source.arrivals, len(source.batch_ids) // 2),
            source.arrivals,
        ):
            batch_ids, ingested = list(arrivals), []
            failed = _raises_injected_failure(
                lambda: ingested.extend(
                    ingest_deliveries(source.inbox, faulty_warehouse, runs)
                )
            )
            ingested += ingest_deliveries(source.inbox, warehouse, runs)
            if ingested and not failed:
                raise DrillFailed(
                    f"the batches {batch_ids} were stored without the planned failure"
                )
        if ingest_deliveries(source.inbox, warehouse, runs):
            raise DrillFailed("a run without new messages stored trades")
    return count_rows_by_batch(warehouse)


def count_rows_by_batch(warehouse: Warehouse) -> DataFrame:
    """Count rows per batch in the three fact tables. Counts should satisfy raw = cleaned = flagged + clean."""
    cleaned_df = warehouse.cleaned_trades.read()
    tables = {
        "raw_rows": warehouse.raw_trades.read(),
        "cleaned_rows": cleaned_df,
        "flagged_rows": warehouse.flagged_trades.read(),
        "clean_rows": cleaned_df.where("NOT is_flagged"),
    }
    tagged_dfs = [
        df.select("batch_id", lit(name).alias("source")) for name, df in tables.items()
    ]
    counts = [count_if(col("source") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("batch_id").agg(*counts)


def run_rebuild_drill(
    history: DataFrame, warehouse: Warehouse, stall_limit_seconds: float = 5
) -> DataFrame:
    """Rebuild reports in a scratch warehouse with injected faults, and return the totals readers see per phase.

    Reports are first built without the latest ingestion (`built`). After it is appended, a rebuild and its retry
    fail on the first table (`failed`), another times out there (`timed_out`), and a final one succeeds (`retried`).
    """
    spark = warehouse.spark
    raw_path = warehouse.path("drill_trades")
    latest_micros = history.agg(F.max(unix_micros("ingestion_timestamp"))).first()[0]
    is_latest = unix_micros("ingestion_timestamp").eqNullSafe(latest_micros)
    phase_totals = []

    def rebuild(target: Warehouse) -> None:
        build_fn = partial(build_reports, target, raw_path)
        run_stage(
            spark, "report", build_fn, DEFAULT_LIMITS.report, retry_delay_seconds=0
        )

    def record_totals(phase: str) -> None:
        by_model = (
            Reports.published(spark.newSession(), spark.catalog.currentDatabase())
            .overview()
            .groupBy("model")
        )
        totals = {
            model: sums
            for model, *sums in by_model.sum("row_count", "total_quantity").collect()
        }
        phase_totals.extend(
            (phase, model, *totals.get(model, (0, 0))) for model in MODELS
        )

    history.where(~is_latest).write.parquet(raw_path)
    rebuild(warehouse)
    record_totals("built")

    history.where(is_latest).write.mode("append").parquet(raw_path)
    failing_warehouse = _FaultyWarehouse(
        warehouse, f"raise_error('{_INJECTED_FAILURE_MESSAGE}')"
    )
    if (
        not _raises_injected_failure(lambda: rebuild(failing_warehouse))
        or failing_warehouse.writes_begun != 2
    ):
        raise DrillFailed(
            "the rebuild and its retry did not both fail in their first table"
        )
    record_totals("failed")

    slow_warehouse = _FaultyWarehouse(
        warehouse,
        f"reflect('java.lang.Thread', 'sleep', {int(stall_limit_seconds * 3000)}L)",
    )
    if not _times_out(
        lambda: run_with_timeout(
            spark, stall_limit_seconds, lambda: build_reports(slow_warehouse, raw_path)
        )
    ):
        raise DrillFailed("the stalled rebuild was not ended at its limit")
    if slow_warehouse.writes_begun != 1:
        raise DrillFailed(
            "the rebuild was ended before it could stall; raise stall_limit_seconds"
        )
    record_totals("timed_out")

    rebuild(warehouse)
    record_totals("retried")
    return spark.createDataFrame(
        phase_totals,
        "phase string, model string, row_count bigint, total_quantity bigint",
    )


def _raises_injected_failure(func: Callable[[], object]) -> bool:
    """Return whether `func` raises the injected failure. Any other error propagates."""
    try:
        func()
    except (StreamingQueryException, StageFailed) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error.__cause__ or error):
            raise
        return True
    return False


def _times_out(func: Callable[[], object]) -> bool:
    try:
        func()
    except TimeoutError:
        return True
    return False
