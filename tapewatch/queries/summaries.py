"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import sketches
from tapewatch.queries.common import create_scratch_warehouse, read_valid_feed
from tapewatch.sources.inputs import read_feed, read_history


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size percentiles per symbol."""
    return sketches.estimate_size_percentiles(read_valid_feed(spark, data_dir))


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per batch and symbol, and use them to estimate distinct traders and trade IDs."""
    sketches_df = sketches.build_activity_sketches(read_valid_feed(spark, data_dir))
    return sketches.estimate_active_traders(
        create_scratch_warehouse(spark).replace("activity_sketches", sketches_df)
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter (trader, symbol) pairs without maintaining a count for every pair."""
    return sketches.find_heavy_hitter_pairs(read_valid_feed(spark, data_dir))


def approx_seen_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of historical trade IDs and check the feed using only that filter."""
    bloom_filter_df = sketches.build_trade_id_bloom_filter(
        read_history(spark, data_dir)
    )
    stored_filter_df = create_scratch_warehouse(spark).replace(
        "trade_id_filter", bloom_filter_df
    )
    incoming_df = read_feed(spark, data_dir).select("record_id", "batch_id", "trade_id")
    return sketches.probe_bloom_filter(incoming_df, stored_filter_df)
