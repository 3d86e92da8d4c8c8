"""Price, volume and position queries."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import market, positions
from tapewatch.queries.common import read_timed_feed


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute price and volume bars per symbol."""
    return market.price_bars(read_timed_feed(spark, data_dir))


def symbol_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a symbol traded at least five times its recent volume."""
    return market.symbol_volume_spikes(read_timed_feed(spark, data_dir))


def cross_exchange_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades priced far from the symbol's latest trade on another exchange."""
    return market.cross_exchange_price_gaps(read_timed_feed(spark, data_dir))


def large_order_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price impact of each very large order."""
    return market.large_order_price_impact(read_timed_feed(spark, data_dir))


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's daily net quantity and cumulative position per symbol."""
    return positions.net_positions(read_timed_feed(spark, data_dir))


def round_trip_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's realized profit on round-trip trades."""
    return positions.round_trip_profit(read_timed_feed(spark, data_dir))
