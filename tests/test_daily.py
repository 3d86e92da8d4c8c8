import time
from pathlib import Path

import pytest

from tapewatch.jobs import daily
from tapewatch.jobs.reporting import TRADER_REPORT
from tapewatch.jobs.stages import StageFailed, run_stage
from tapewatch.sources.topics import FolderTopic
from tapewatch.streaming.drain import drain
from tapewatch.time_limits import run_with_timeout
from tests.building import feed
from tests.comparing import values


@pytest.fixture
def run(spark, warehouse, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    return lambda *trades: daily.run_daily(
        feed(spark, *trades), topic, warehouse, retry_delay_seconds=0
    )


def inject_stage_failures(monkeypatch, stage: str, failures: int) -> None:
    """Patch a stage to raise after completing its work on the first `failures` attempts."""
    stage_fn, attempts = getattr(daily, stage), []

    def flaky_stage(*args):
        attempts.append(stage_fn(*args))
        if len(attempts) <= failures:
            raise OSError("connection lost")
        return attempts[-1]

    monkeypatch.setattr(daily, stage, flaky_stage)


def test_every_stage_is_retried_without_duplicating_rows(run, monkeypatch):
    for stage in ("publish_feed", "ingest_topic", "build_reports", "check_trades"):
        inject_stage_failures(monkeypatch, stage, failures=1)
    result = run({}, {"is_suspicious": True})
    assert result.succeeded
    amounts = dict(values(result.summary(), "item", "amount"))
    assert len(amounts) == 18
    table_counts = {
        "raw_trades": 2,
        "cleaned_trades": 2,
        "flagged_trades": 1,
        "stg_trades": 2,
    }
    assert {item: amount for item, amount in amounts.items() if amount} == {
        **table_counts,
        "LOW": 1,
        "HIGH RISK": 1,
    }


def test_second_failure_aborts_run_before_next_stage(run, warehouse, monkeypatch):
    inject_stage_failures(monkeypatch, "ingest_topic", failures=2)
    with pytest.raises(StageFailed, match="ingest"):
        run({})
    assert not Path(warehouse.path(TRADER_REPORT)).exists()


def test_failed_check_fails_run_but_keeps_reports(run):
    result = run({"trade_id": "same"}, {"trade_id": "same"})
    assert (result.succeeded, result.checks.failed) == (False, ["unique:trade_id"])
    assert values(result.reports.trader_risk, "total_trades") == [2]


def test_hung_stream_is_stopped_on_timeout_and_retried(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "source"))
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "source"))
    delays_ms = iter([600_000, 0])

    def process_batch(batch_df, epoch_id) -> None:
        batch_df.selectExpr(
            f"reflect('java.lang.Thread', 'sleep', {next(delays_ms)}L)"
        ).collect()

    run_stage(
        spark,
        "ingest",
        lambda: drain(stream_df, str(tmp_path / "progress"), process_batch),
        10,
        retry_delay_seconds=0,
    )
    assert not list(delays_ms)
    assert not spark.streams.active


def test_nothing_is_published_after_timeout(spark, warehouse):
    def publish_after_timeout() -> None:
        time.sleep(1)
        warehouse.publish("late_report", spark.range(0))

    with pytest.raises(TimeoutError):
        run_with_timeout(spark, 0.2, publish_after_timeout)
    assert not warehouse.published("late_report").exists()
