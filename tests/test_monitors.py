import re
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapewatch.queries.sql import load_statements
from tapewatch.sources.inputs import read_feed, read_messages
from tapewatch.streaming.aggregates import FeedTotals, SymbolWindows
from tapewatch.streaming.carry_over import LateTrades, RepeatOffenders, RunningBaselines
from tapewatch.streaming.lookups import FirstSeenTrades, TraderBursts
from tapewatch.streaming.patterns import SpoofSequences, TraderSessions, WashPairs
from tapewatch.streaming.replay import replay
from tests.building import buy, feed, timestamp_at, sell
from tests.comparing import assert_same_rows, plans_run, run_sql, values

MONITORS = {
    "stream_feed_totals": (FeedTotals, read_feed),
    "stream_first_seen_trades": (FirstSeenTrades, read_feed),
    "stream_symbol_windows": (SymbolWindows, read_messages),
    "stream_trader_bursts": (TraderBursts, read_feed),
    "stream_trader_sessions": (TraderSessions, read_feed),
    "stream_wash_pairs": (WashPairs, read_feed),
    "stream_spoof_sequences": (SpoofSequences, read_feed),
    "stream_running_baselines": (RunningBaselines, read_feed),
    "stream_repeat_offenders": (RepeatOffenders, read_feed),
    "stream_late_trades": (LateTrades, read_feed),
}

SECONDS_TO_MIDNIGHT = 14 * 3_600


def crash_before_commit(monitor):
    """Patch the monitor to fail after writing output but before Spark commits the batch (the worst case)."""
    original_store = monitor.store

    def store_then_crash(df, epoch):
        original_store(df, epoch)
        raise OSError("crashed")

    monitor.store = store_then_crash
    return monitor


def collect_results_per_batch(monitor, records, *columns) -> list[list]:
    results = []
    with replay(records) as source:
        for _ in source.arrivals:
            monitor.drain(source.inbox.stream())
            results.append(values(monitor.result(), *columns))
    return results


@pytest.mark.parametrize("name", MONITORS)
def test_output_is_exactly_once_across_restarts_and_crash(
    spark, awkward_dir, tmp_path, name
):
    monitor_type, read_input = MONITORS[name]

    def create_monitor():
        return monitor_type(spark, str(tmp_path))

    with replay(read_input(spark, awkward_dir)) as source:

        def advance_stream(num_batches: int | None):
            assert list(islice(source.arrivals, num_batches))
            return source.inbox.stream()

        create_monitor().drain(advance_stream(3))
        with pytest.raises(StreamingQueryException, match="crashed"):
            crash_before_commit(create_monitor()).drain(advance_stream(2))
        create_monitor().drain(advance_stream(None))
    assert_same_rows(
        create_monitor().result(), run_sql(load_statements()[name], awkward_dir)
    )


def test_wash_pair_spanning_midnight_is_emitted_when_second_leg_arrives(
    spark, tmp_path
):
    legs = [sell(SECONDS_TO_MIDNIGHT), buy(SECONDS_TO_MIDNIGHT - 60, batch_id=2)]
    records = feed(spark, *legs, {"batch_id": 1, "price": None})
    results = collect_results_per_batch(
        WashPairs(spark, str(tmp_path)), records, "sell_record_id", "detected_batch_id"
    )
    assert results == [[], [], [(0, 2)]]


def test_late_trades_complete_retract_and_recreate_spoof_sequence(spark, tmp_path):
    trades = [sell(0, quantity=50_000), buy(30), buy(20, quantity=5_000), buy(10)]
    records = feed(
        spark,
        *[{**trade, "batch_id": batch_id} for batch_id, trade in enumerate(trades)],
    )
    results = collect_results_per_batch(
        SpoofSequences(spark, str(tmp_path)), records, "small_record_id"
    )
    assert results == [[], [1], [], [3]]


def test_late_trade_merges_two_sessions_across_midnight(spark, tmp_path):
    times = [SECONDS_TO_MIDNIGHT + offset for offset in (-600, 0, 600)]
    records = feed(spark, buy(times[0]), buy(times[2]), buy(times[1], batch_id=1))
    results = collect_results_per_batch(
        TraderSessions(spark, str(tmp_path)), records, "session_start", "trade_count"
    )
    assert results == [
        [(timestamp_at(times[0]), 1), (timestamp_at(times[2]), 1)],
        [(timestamp_at(times[0]), 3)],
    ]


def test_baseline_persists_across_batches_without_valid_trades(spark, tmp_path):
    records = feed(
        spark,
        *[
            {"batch_id": n, "quantity": size}
            for n, size in enumerate([0, 100, 0, 500, 900])
        ],
    )
    spikes = RunningBaselines(spark, str(tmp_path)).replay(records)
    assert values(spikes, "quantity", "baseline_quantity") == [
        (500, 100.0),
        (900, pytest.approx(180.0)),
    ]


def test_watermark_drops_late_trades_for_expired_windows(spark, tmp_path):
    records = feed(
        spark, buy(0), buy(7_200), buy(7_201, batch_id=1), buy(1, batch_id=2)
    )
    windows = SymbolWindows(spark, str(tmp_path), max_lateness="1 hour").replay(records)
    assert values(windows, "window_start", "trade_count") == [
        (timestamp_at(0), 1),
        (timestamp_at(7_200), 2),
    ]


def test_totals_are_published_after_every_batch(spark, tmp_path):
    FeedTotals(spark, str(tmp_path)).replay(
        feed(spark, *[{"batch_id": batch_id} for batch_id in range(12)])
    )
    epoch_totals = (
        spark.read.parquet(str(tmp_path / "feed_totals"))
        .groupBy("epoch")
        .max("total_count")
    )
    assert values(epoch_totals.toDF("epoch", "total"), "epoch", "total") == [
        (n, n + 1) for n in range(12)
    ]


@pytest.mark.parametrize(
    ("monitor_type", "memory", "expected"),
    [(FirstSeenTrades, "first_seen_trades", 28), (TraderBursts, "memory", 2)],
)
def test_single_trade_batch_reads_and_writes_only_its_partition(
    spark, tmp_path, monitor_type, memory, expected
):
    initial_trades = [buy(day * 86_400) for day in range(3) for _ in range(9)]
    monitor = monitor_type(spark, str(tmp_path))

    def read_state_files() -> dict[Path, bytes]:
        return {
            file: file.read_bytes() for file in (tmp_path / memory).rglob("*.parquet")
        }

    with replay(feed(spark, *initial_trades, buy(1, batch_id=1))) as source:
        monitor.drain(source.inbox.stream(), islice(source.arrivals, 1))
        initial_files = read_state_files()
        with plans_run(spark) as plans:
            monitor.drain(source.inbox.stream(), source.arrivals)
    [new_file] = read_state_files().keys() - initial_files.keys()
    column, value = new_file.parent.name.split("=")
    assert initial_files.items() < read_state_files().items()
    assert any(
        re.search(rf"PartitionFilters: .*\({column}#\w+ = {value}\)", plan)
        for plan in plans
    )
    assert monitor.result().count() == expected


@pytest.mark.parametrize(
    ("monitor_type", "key", "rows_per_key"),
    [(FirstSeenTrades, "trade_id", 1), (TraderBursts, "trader_id", 2)],
)
def test_state_lookup_does_not_broadcast_batch_keys(
    spark, tmp_path, monitor_type, key, rows_per_key
):
    ids = [f"K{i}" for i in range(40)]
    records = feed(
        spark,
        *[{key: id_, "batch_id": batch_id} for batch_id in (0, 1) for id_ in ids * 5],
    )
    with plans_run(spark) as plans:
        result = monitor_type(spark, str(tmp_path)).replay(records)
    assert plans
    assert not re.findall(rf"BroadcastExchange\s+Input .*{key}#", "\n".join(plans))
    assert values(result, key) == sorted(ids * rows_per_key)
