"""Publish trade records to a topic, and quarantine messages that ingestion rejects."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tapewatch.operators.feed_audit import LABEL_COUNTS
from tapewatch.operators.messages import encode_messages, find_rejected_messages
from tapewatch.schema import MESSAGE_ID
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import materialize
from tapewatch.sources.tables import read_table, overwrite_partitions
from tapewatch.sources.topics import Topic
from tapewatch.sources.warehouse import Warehouse
from tapewatch.streaming.drain import drain

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_messages"


@dataclass(frozen=True)
class PublishCounts:
    """Counts of published messages by upstream label."""

    total_count: int
    suspicious_count: int
    normal_count: int


def publish_feed(feed: DataFrame, topic: Topic) -> PublishCounts:
    """Publish every record, valid or not, as a JSON message keyed by symbol."""
    metrics = Observation()
    records = topic.unsent(feed).observe(
        metrics, *[F.expr(expr).alias(name) for name, expr in LABEL_COUNTS.items()]
    )
    topic.send(encode_messages(records))
    counts = PublishCounts(**metrics.get)
    log.info(
        "sent %d messages, %d of them suspicious",
        counts.total_count,
        counts.suspicious_count,
    )
    return counts


def publish_stream(
    feed: DataFrame, topic: Topic, checkpoint: str
) -> list[PublishCounts]:
    """Publish the stream's new records, resuming from `checkpoint`."""
    batch_counts: list[PublishCounts] = []
    drain(
        feed,
        checkpoint,
        lambda batch_df, _: batch_counts.append(publish_feed(batch_df, topic)),
    )
    return batch_counts


def quarantine(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write rejected messages with their raw payloads, and return the quarantine table.

    Only partitions for the input batches are rewritten. Existing rows are merged with the new ones and
    deduplicated, so a batch can safely be replayed or arrive in parts.
    """
    spark = warehouse.spark
    path = warehouse.path(QUARANTINE_TABLE)
    rejected_df = find_rejected_messages(messages)
    if Folder(spark, path).numbered("batch_id"):
        existing_df = read_table(spark, path, dict(rejected_df.dtypes))
        existing_df = existing_df.join(
            messages.select("batch_id").distinct(), "batch_id", "left_semi"
        )
        rejected_df = materialize(
            rejected_df.unionByName(existing_df).dropDuplicates(list(MESSAGE_ID))
        )
    return overwrite_partitions(rejected_df, path, "batch_id")


def quarantine_stream(messages: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine rejected messages that have arrived on the stream since the last run."""
    drain(
        messages,
        warehouse.path("checkpoints/quarantine"),
        lambda batch_df, _: quarantine(batch_df, warehouse),
    )
