"""Data quality checks on stored trades and audits of the feed."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import feed_audit, quality
from tapewatch.queries.common import (
    read_staged_history,
    read_timed_feed,
    read_valid_feed,
    read_valid_history,
)
from tapewatch.sources.inputs import read_feed, read_messages, read_runs


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven data quality checks on the staged trades and report which pass."""
    return quality.build_quality_report(read_staged_history(spark, data_dir))


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trade IDs, distinguishing exact duplicates from conflicting versions."""
    return quality.duplicate_trade_ids(read_staged_history(spark, data_dir))


def invalid_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged trades whose side is missing or unknown."""
    return quality.invalid_sides(read_staged_history(spark, data_dir))


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, suspicious and normal records in the feed."""
    return feed_audit.feed_summary(read_feed(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, valid and flagged records per run, including empty runs."""
    return feed_audit.batch_summary(
        read_feed(spark, data_dir), read_runs(spark, data_dir)
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field per batch to detect when a producer starts omitting or corrupting values."""
    return feed_audit.profile_fields(read_feed(spark, data_dir))


def labelled_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records labelled suspicious upstream."""
    return feed_audit.filter_labelled_trades(read_feed(spark, data_dir))


def notional_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades whose reported notional is missing or does not match quantity times price."""
    return feed_audit.notional_mismatches(read_valid_feed(spark, data_dir))


def off_hours_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades timestamped on a weekend, before market open or after market close."""
    return feed_audit.off_hours_trades(read_timed_feed(spark, data_dir))


def amended_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades whose quantity or price was changed after they were first reported."""
    return feed_audit.amended_trades(
        read_valid_feed(spark, data_dir), read_valid_history(spark, data_dir)
    )


def reconcile_feed_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming trades that are already stored, distinguishing duplicates from modified records."""
    return feed_audit.reconcile_with_history(
        read_valid_feed(spark, data_dir), read_valid_history(spark, data_dir)
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps and resets, which indicate lost messages or a recreated topic."""
    return feed_audit.find_offset_gaps(read_messages(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag per run and count the late trades that belonged in an earlier run."""
    return feed_audit.ingestion_lag(
        read_timed_feed(spark, data_dir), read_runs(spark, data_dir)
    )
