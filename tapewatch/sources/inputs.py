"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch import schema
from tapewatch.sources.tables import read_table


def history_path(data_dir: str) -> str:
    """Return the path of the trade history table."""
    return f"{data_dir}/trade_history.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed, uncleaned trade records, each with a unique record_id and its batch_id."""
    return read_table(spark, f"{data_dir}/trade_feed.parquet", schema.FEED)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read undecoded topic messages, each with the id of the batch that consumed it."""
    return read_table(spark, f"{data_dir}/trade_messages.parquet", schema.MESSAGES)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trades from previous runs. They have no primary key and may contain duplicates."""
    return read_table(spark, history_path(data_dir), schema.HISTORY)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per ingestion run. A run's start time serves as its batch's ingestion time."""
    return read_table(spark, f"{data_dir}/ingest_runs.parquet", schema.RUNS)


def read_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order event log. Events may be late, duplicated or missing."""
    return read_table(spark, f"{data_dir}/order_events.parquet", schema.ORDER_EVENTS)


def read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of analyst decisions on feed records."""
    return read_table(spark, f"{data_dir}/alert_decisions.parquet", schema.DECISIONS)
