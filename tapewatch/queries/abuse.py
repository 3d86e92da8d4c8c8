"""Detectors for wash trading, spoofing, price manipulation and collusion between accounts."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import (
    backtests,
    counterparties,
    lockstep,
    manipulation,
    spoofing,
    wash,
)
from tapewatch.queries.common import read_timed_feed


def wash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buy/sell pairs with the same trader, symbol, quantity and price within one minute."""
    return wash.find_wash_pairs(read_timed_feed(spark, data_dir))


def wash_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match wash trade legs one-to-one to avoid double-counting repeated buys and sells."""
    return wash.match_wash_pairs_one_to_one(read_timed_feed(spark, data_dir))


def wash_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each symbol's daily volume that comes from wash trades."""
    return wash.wash_volume_share(read_timed_feed(spark, data_dir))


def spoof_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect very large orders immediately followed by a small trade from the same trader."""
    return spoofing.detect_spoof_sequences(read_timed_feed(spark, data_dir))


def detector_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wash and spoof detectors with the upstream labels."""
    return backtests.detector_label_agreement(read_timed_feed(spark, data_dir))


def matched_trader_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of traders who repeatedly take opposite sides of identical trades."""
    return counterparties.find_matched_trader_pairs(read_timed_feed(spark, data_dir))


def circular_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-trader cycles in which a lot returns to its original seller."""
    return counterparties.find_circular_trades(read_timed_feed(spark, data_dir))


def trader_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by repeated matched trades."""
    return counterparties.trader_rings(read_timed_feed(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate label-based risk through the graph of matched trades."""
    return counterparties.propagate_risk(read_timed_feed(spark, data_dir))


def lockstep_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that are active in the same symbols in the same minutes."""
    return lockstep.find_lockstep_traders(read_timed_feed(spark, data_dir))


def marking_the_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect closes where one trader's net volume moved a symbol away from its daily reference price."""
    return manipulation.detect_marking_the_close(read_timed_feed(spark, data_dir))


def price_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sequences in which a trader buys at rising prices or sells at falling prices."""
    return manipulation.detect_price_ramps(read_timed_feed(spark, data_dir))


def front_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each trader trades just ahead of other traders' large orders."""
    return manipulation.detect_front_running(read_timed_feed(spark, data_dir))
