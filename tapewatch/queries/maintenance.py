"""Queries for merging, backfilling and compacting stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.backfill import backfill_alerts, store_alerts
from tapewatch.jobs.compaction import compact_history
from tapewatch.jobs.merging import TradeLedger, TraderFeatureStore
from tapewatch.operators.cleaning import with_ingestion_time
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS, Thresholds
from tapewatch.queries.common import (
    create_scratch_warehouse,
    read_staged_history,
    read_valid_feed,
    read_valid_history,
)
from tapewatch.sources.inputs import history_path, read_runs

REVISED_THRESHOLDS = Thresholds(
    volume_ratio=8.0, order_size=30_000, price_deviation_pct=15.0
)


def merge_trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored trades, keeping one current row per trade ID."""
    ledger = TradeLedger(create_scratch_warehouse(spark))
    ledger.start_from(read_valid_history(spark, data_dir))
    ledger.merge(read_valid_feed(spark, data_dir))
    return ledger.read()


def merge_trader_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored trader features from new batches."""
    store = TraderFeatureStore(create_scratch_warehouse(spark))
    store.start_from(read_staged_history(spark, data_dir))
    store.merge(
        with_ingestion_time(
            read_valid_feed(spark, data_dir), read_runs(spark, data_dir)
        )
    )
    return store.read()


def rescore_new_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored alerts using revised thresholds and return the scores that changed."""
    trades_df = read_valid_feed(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    store_alerts(trades_df, warehouse, DEFAULT_THRESHOLDS)
    return backfill_alerts(trades_df, warehouse, DEFAULT_THRESHOLDS, REVISED_THRESHOLDS)


def compact_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored trades partitioned by ingestion date, dropping exact duplicates."""
    return compact_history(create_scratch_warehouse(spark), history_path(data_dir))
