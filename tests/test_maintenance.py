import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tapewatch.jobs.backfill import backfill_alerts, store_alerts, stored_alerts
from tapewatch.jobs.compaction import COMPACTED_TABLE, compact_history
from tapewatch.jobs.evidence import EVIDENCE_TABLE, export_evidence
from tapewatch.jobs.merging import TradeLedger, TraderFeatureStore
from tapewatch.jobs.reporting import build_reports
from tapewatch.operators.cleaning import with_ingestion_time, with_trade_time
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS, Thresholds, score_trades
from tapewatch.sources.epochs import Epoch
from tapewatch.sources.snapshots import UpsertTable
from tapewatch.sources.warehouse import Warehouse
from tests.building import buy, feed, history, timestamp_at, sell
from tests.comparing import values

SECONDS_PER_DAY = 86_400
HIGH_RISK = {"quantity": 50_000, "price": 20.0, "is_suspicious": True}


def list_partitions(path: str) -> list[str]:
    return sorted(partition_dir.name for partition_dir in Path(path).glob("*=*"))


def test_ledger_skips_merged_batches_and_keeps_latest_version(spark, warehouse):
    ledger = TradeLedger(warehouse)
    ledger.start_from(history(spark, {"trade_id": "X", "quantity": 1}))
    old_batch, new_batch = (
        feed(spark, {"trade_id": "X", "batch_id": n, "quantity": 10 + n})
        for n in (1, 2)
    )
    assert [
        ledger.merge(batch)
        for batch in (new_batch, new_batch, old_batch.union(new_batch))
    ] == [True, False, True]
    ledger.start_from(history(spark, {"trade_id": "too late"}))
    assert values(ledger.read(), "trade_id", "quantity", "times_seen") == [("X", 12, 3)]


def test_failed_merge_preserves_ledger_and_can_be_retried(spark, warehouse):
    ledger = TradeLedger(warehouse)
    ledger.start_from(history(spark, {"quantity": 1}))
    incoming_df = warehouse.replace("incoming", feed(spark, {"quantity": 2}))
    failing_df = incoming_df.withColumn(
        "price", expr("if(quantity = 2, raise_error('disk lost'), price)")
    )
    with pytest.raises(Exception, match="disk lost"):
        ledger.merge(failing_df)
    assert values(ledger.read(), "quantity") == [1]
    assert ledger.merge(incoming_df)
    assert values(ledger.read(), "quantity", "times_seen") == [(2, 2)]


def test_ledger_merge_writes_only_changed_trade_ids(spark, warehouse):
    ledger = TradeLedger(warehouse)
    ledger.start_from(history(spark, *[{}] * 50))
    base_files = set(Path(warehouse.root).rglob("rows/*.parquet"))
    ledger.merge(feed(spark, {"quantity": 7}))
    delta_files = set(Path(warehouse.root).rglob("rows/*.parquet")) ^ base_files
    assert values(spark.read.parquet(*map(str, delta_files)), "trade_id") == ["T0"]
    assert values(ledger.read(), "quantity", "times_seen") == [(7, 2), *[(100, 1)] * 49]


def test_upsert_table_compacts_deltas_and_removes_old_versions(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    table.create(spark.sql("VALUES (NULL, 100L), (5, 1L) AS start(key, n)"))
    for batch_id in range(5):
        table.merge(
            spark.sql(f"SELECT {batch_id}L batch_id, int(NULL) key, 1L n"),
            lambda df: df.drop("batch_id"),
        )
        assert values(table.read(), "key", "n") == [(None, 101 + batch_id), (5, 1)]
    assert len(list_partitions(str(tmp_path))) == 4


def test_reading_uninitialised_ledger_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        TradeLedger(warehouse).read()


def test_feature_store_merge_is_incremental_and_idempotent(spark, warehouse):
    store = TraderFeatureStore(warehouse)
    store.start_from(history(spark, {"trader_desk": None, "trade_value": None}))
    for batch_id in (1, 2, 1):
        trade = {
            "batch_id": batch_id,
            "trader_desk": None,
            "trade_value": 10.0 * batch_id,
            "is_suspicious": True,
        }
        store.merge(with_ingestion_time(feed(spark, trade)))
    assert values(
        store.read(), "total_trades", "avg_trade_value", "suspicious_rate_pct"
    ) == [(3, 15.0, 66.67)]


def test_backfill_overwrites_only_target_batches_and_clears_withdrawn_alerts(
    spark, warehouse
):
    trades = feed(
        spark,
        *[
            {"batch_id": n, "quantity": size}
            for n, size in enumerate([50_000, 90_000, 50_000])
        ],
    )
    store_alerts(trades, warehouse, DEFAULT_THRESHOLDS)
    assert values(stored_alerts(warehouse), "batch_id") == [0, 1, 2]
    relaxed_thresholds = Thresholds(order_size=60_000)
    for _ in range(2):
        alert_changes = backfill_alerts(
            trades.where("batch_id < 2"),
            warehouse,
            DEFAULT_THRESHOLDS,
            relaxed_thresholds,
        )
        assert values(alert_changes, "batch_id", "alert_change") == [(0, "withdrawn")]
        assert values(stored_alerts(warehouse), "batch_id") == [1, 2]


def test_flagged_trade_report_reflects_backfill(spark, warehouse):
    trades = feed(
        spark,
        *[
            {"batch_id": n, "quantity": size}
            for n, size in enumerate([50_000, 40_000, 50_000])
        ],
    )
    warehouse.flagged_trades.append(
        with_trade_time(score_trades(trades)).where("is_flagged"), Epoch("ingest", 0)
    )
    backfill_alerts(
        trades.where("batch_id = 0"),
        warehouse,
        DEFAULT_THRESHOLDS,
        Thresholds(order_size=60_000),
    )
    backfill_alerts(
        trades.where("batch_id = 1"),
        warehouse,
        DEFAULT_THRESHOLDS,
        Thresholds(order_size=30_000),
    )
    assert values(build_reports(warehouse).flagged_trades, "trade_id") == ["T1", "T2"]


def test_compaction_removes_only_exact_duplicates_and_is_idempotent(
    spark, warehouse, tmp_path
):
    trade = {"trade_id": None, "price": math.nan}
    near_duplicates = [
        {**trade, "exchange": "exa"},
        {**trade, "ingestion_timestamp": timestamp_at(SECONDS_PER_DAY)},
    ]
    warehouse.import_history(history(spark, trade, trade, *near_duplicates))
    assert values(
        compact_history(warehouse), "rows_before", "rows_after", by="ingestion_date"
    ) == [(3, 2), (1, 1)]
    assert warehouse.raw_trades.read().count() == 4

    compacted_path = warehouse.path(COMPACTED_TABLE)
    assert list_partitions(compacted_path) == [
        "ingestion_date=2025-03-03",
        "ingestion_date=2025-03-04",
    ]
    rerun_stats = compact_history(
        Warehouse(spark, str(tmp_path / "again")), compacted_path
    )
    assert values(rerun_stats, "rows_before", "rows_after", by="ingestion_date") == [
        (2, 2),
        (1, 1),
    ]


def test_compaction_rejects_overwriting_source(warehouse):
    with pytest.raises(ValueError, match="apart from the source"):
        compact_history(warehouse, warehouse.path(COMPACTED_TABLE))


def test_evidence_export_overwrites_previous_export_with_one_document_per_alert(
    spark, warehouse, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    export_evidence(feed(spark, buy(0), buy(1, **HIGH_RISK)), warehouse)
    export_evidence(
        feed(
            spark, sell(SECONDS_PER_DAY + 1e-6), buy(SECONDS_PER_DAY + 1, **HIGH_RISK)
        ),
        warehouse,
    )

    path = warehouse.path(EVIDENCE_TABLE)
    assert list_partitions(path) == ["trade_date=2025-03-04"]
    [document] = [
        json.loads(line)
        for file in Path(path).rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    [prior_trade] = document["trades_before"]
    assert (prior_trade["trade_timestamp"], prior_trade["order_type"]) == (
        "2025-03-04T10:00:00.000001Z",
        "SELL",
    )
    assert (
        prior_trade["quantity"],
        prior_trade["price"],
        document["trades_after"],
    ) == (100, 10.0, [])
