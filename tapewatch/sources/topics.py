"""Message topics backed by Kafka, or by files when no broker is available.

Both produce a stream with the same columns, so every streaming job runs on either.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, xxhash64

from tapewatch.schema import MESSAGE_ID, MESSAGES
from tapewatch.sources.inbox import Inbox

DEFAULT_TOPIC = "trades"

_TOPIC_MESSAGE_SCHEMA = {"record_id": "bigint", **MESSAGES}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    Messages produced by tapewatch carry their batch_id in a header. Messages from other producers
    are grouped into one batch per run, covering the backlog that the run consumes.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    fail_on_data_loss: bool = False
    # Messages are keyed by symbol, so a hot symbol skews one partition. Splitting it into offset
    # ranges of this size spreads the read across executors.
    messages_per_task: int = 1_000_000

    def reader_options(self) -> dict[str, str]:
        """Return source options: start at the earliest offset, with no rate limit as it would alter batch boundaries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def writer_options(self) -> dict[str, str]:
        """Return sink options: acks from all in-sync replicas, three retries, a short linger and gzip."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.linger.ms": "10",
            "kafka.compression.type": "gzip",
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of messages."""
        return from_broker_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def unsent(self, feed_df: DataFrame) -> DataFrame:
        """Return the feed unchanged. The broker cannot report what was already sent, so delivery is at-least-once."""
        return feed_df

    def send(self, messages_df: DataFrame) -> None:
        to_broker_records(messages_df).write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as gzip-compressed Parquet, partitioned by batch. Each record is sent once."""

    path: str

    def inbox(self, spark: SparkSession) -> Inbox:
        return Inbox(spark, self.path, _TOPIC_MESSAGE_SCHEMA)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of messages, each with its batch_id."""
        return _fill_missing_ids(self.inbox(spark).stream())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic as a batch DataFrame."""
        return _fill_missing_ids(self.inbox(spark).read())

    def unsent(self, feed_df: DataFrame) -> DataFrame:
        """Return the feed records not yet in the topic. Only batches present in both are compared."""
        inbox = self.inbox(feed_df.sparkSession)
        overlap_df = (
            feed_df.select("batch_id")
            .where(col("batch_id").isin(inbox.batch_ids()))
            .distinct()
        )
        common_batch_ids = [row.batch_id for row in overlap_df.collect()]
        if not common_batch_ids:
            return feed_df
        sent_df = inbox.read().where(col("batch_id").isin(common_batch_ids))
        return feed_df.join(sent_df, ["record_id", "batch_id"], "left_anti")

    def send(self, messages_df: DataFrame) -> None:
        inbox = self.inbox(messages_df.sparkSession)
        with inbox.staging(messages_df, compression="gzip") as staging_dir:
            for batch_id in staging_dir.numbered("batch_id"):
                inbox.deliver(staging_dir, batch_id)


Topic = KafkaTopic | FolderTopic


def from_broker_records(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema.

    If the batch_id header is missing, it defaults to the micro-batch timestamp in milliseconds. That timestamp
    is stable across retries and, unlike the micro-batch number, keeps increasing under a new checkpoint.
    """

    def build_header_expr(name: str) -> str:
        return f"try_cast(string(get(filter(headers, header -> header.key = '{name}'), 0).value) AS bigint)"

    messages_df = kafka_df.selectExpr(
        f"{build_header_expr('record_id')} AS record_id",
        f"coalesce({build_header_expr('batch_id')}, unix_millis(current_timestamp())) AS batch_id",
        "CAST(partition AS bigint) AS topic_partition",
        "offset AS msg_offset",
        "timestamp AS broker_time",
        "key AS msg_key",
        "value AS msg_value",
    )
    return _fill_missing_ids(messages_df)


def to_broker_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink, with record_id and batch_id as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("record_id", "batch_id")
    ]
    return messages_df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*headers).alias("headers"),
    )


def _fill_missing_ids(messages_df: DataFrame) -> DataFrame:
    """Derive missing offsets (file-backed topics) and record_ids (external producers) from each other."""
    return messages_df.withColumns(
        {
            "record_id": coalesce("record_id", xxhash64(*MESSAGE_ID)),
            "topic_partition": coalesce("topic_partition", lit(0)),
            "msg_offset": coalesce("msg_offset", "record_id"),
        }
    )
