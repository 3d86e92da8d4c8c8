"""Queries for publishing, decoding, cleaning and storing trades."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.publishing import publish_feed, quarantine
from tapewatch.jobs.recovery_drill import run_recovery_drill
from tapewatch.operators import cleaning, messages
from tapewatch.queries.common import create_scratch_warehouse
from tapewatch.schema import MESSAGE_ID, TRADE
from tapewatch.sources.inputs import read_feed, read_messages, read_runs
from tapewatch.sources.scratch import create_scratch_folder
from tapewatch.sources.topics import DEFAULT_TOPIC, FolderTopic
from tapewatch.sources.warehouse import Warehouse
from tapewatch.streaming.ingest import ingest
from tapewatch.streaming.replay import replay


def publish_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feed record as a JSON message keyed by symbol, then read the messages back."""
    topic = FolderTopic(create_scratch_folder(spark, DEFAULT_TOPIC))
    publish_feed(read_feed(spark, data_dir), topic)
    return messages.decode_messages(topic.read(spark)).selectExpr(
        "record_id",
        "batch_id",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
        *TRADE
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize raw messages into typed trade records without failing on malformed messages."""
    return messages.decode_messages(read_messages(spark, data_dir)).select(
        *MESSAGE_ID, *TRADE
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that cleaning would silently drop, each with a rejection reason."""
    quarantined_df = quarantine(
        read_messages(spark, data_dir), create_scratch_warehouse(spark)
    )
    return quarantined_df.select(*MESSAGE_ID, "reason", "value_bytes")


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid records, normalize strings, and add trade time, ingestion time and trade value."""
    return cleaning.clean_trades(read_feed(spark, data_dir), read_runs(spark, data_dir))


def ingest_scored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingestion job and return the scored trades it wrote."""
    return _run_ingestion(spark, data_dir).cleaned_trades.read()


def ingest_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingestion job and return the raw table that the reports read."""
    return _run_ingestion(spark, data_dir).raw_trades.read()


def ingest_flagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingestion job and return the flagged trades with the rules they triggered."""
    return _run_ingestion(spark, data_dir).flagged_trades.read()


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingestion stop, failure and restart, then count rows per batch in the three tables."""
    warehouse = create_scratch_warehouse(spark)
    return run_recovery_drill(
        read_messages(spark, data_dir), read_runs(spark, data_dir), warehouse
    )


def _run_ingestion(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    with replay(read_messages(spark, data_dir)) as replay_source:
        ingest(
            replay_source.inbox.stream(),
            warehouse,
            read_runs(spark, data_dir),
            arrivals=replay_source.arrivals,
        )
    return warehouse
