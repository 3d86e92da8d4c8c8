"""Queries that replay the stored feed or messages through the streaming monitors."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.models.classifiers import SuspicionModel
from tapewatch.queries.common import read_valid_history
from tapewatch.sources.inputs import read_feed, read_messages
from tapewatch.sources.scratch import create_scratch_folder
from tapewatch.streaming.aggregates import FeedTotals, SymbolWindows
from tapewatch.streaming.carry_over import LateTrades, RepeatOffenders, RunningBaselines
from tapewatch.streaming.lookups import FirstSeenTrades, TraderBursts
from tapewatch.streaming.model_scoring import ModelScoring
from tapewatch.streaming.patterns import SpoofSequences, TraderSessions, WashPairs


def stream_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of total, suspicious and normal records in the stream."""
    return FeedTotals(spark, create_scratch_folder(spark, "totals")).replay(
        read_feed(spark, data_dir)
    )


def stream_first_seen_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by trade ID so that resent trades are never stored."""
    return FirstSeenTrades(spark, create_scratch_folder(spark, "first-seen")).replay(
        read_feed(spark, data_dir)
    )


def stream_symbol_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and price range per symbol in 15-minute windows, updating them for late trades."""
    return SymbolWindows(spark, create_scratch_folder(spark, "windows")).replay(
        read_messages(spark, data_dir)
    )


def stream_trader_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on traders with a burst of trades within one minute."""
    return TraderBursts(spark, create_scratch_folder(spark, "bursts")).replay(
        read_feed(spark, data_dir)
    )


def stream_trader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trader's activity, tracking session size and labelled trades."""
    return TraderSessions(spark, create_scratch_folder(spark, "sessions")).replay(
        read_feed(spark, data_dir)
    )


def stream_wash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a wash trade alert as soon as the second leg arrives, even in a later run."""
    return WashPairs(spark, create_scratch_folder(spark, "wash")).replay(
        read_feed(spark, data_dir)
    )


def stream_spoof_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spoof sequences in the stream in event-time order, accounting for late arrivals."""
    return SpoofSequences(spark, create_scratch_folder(spark, "spoofs")).replay(
        read_feed(spark, data_dir)
    )


def stream_running_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag volume spikes against a decaying per-trader baseline maintained across batches."""
    return RunningBaselines(spark, create_scratch_folder(spark, "baselines")).replay(
        read_feed(spark, data_dir)
    )


def stream_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate traders with high-severity alerts in three consecutive runs."""
    return RepeatOffenders(spark, create_scratch_folder(spark, "offenders")).replay(
        read_feed(spark, data_dir)
    )


def stream_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture late trades that lag far behind the latest event time seen for their symbol."""
    return LateTrades(spark, create_scratch_folder(spark, "late")).replay(
        read_feed(spark, data_dir)
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical trades, save it, and score the message stream with the saved model."""
    scratch_dir = create_scratch_folder(spark, "model-scores")
    SuspicionModel.fit(read_valid_history(spark, data_dir)).save(f"{scratch_dir}/model")
    return ModelScoring(spark, scratch_dir, f"{scratch_dir}/model").replay(
        read_messages(spark, data_dir)
    )
