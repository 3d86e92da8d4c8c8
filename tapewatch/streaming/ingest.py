"""Main ingestion job: decode, clean and score the message stream, and write three tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from tapewatch.operators.cleaning import (
    filter_valid_trades,
    with_ingestion_time,
    with_trade_time,
)
from tapewatch.operators.messages import decode_messages
from tapewatch.operators.scoring import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    count_trades_per_batch,
    score_trades,
)
from tapewatch.schema import RAW_TRADES
from tapewatch.sources.epochs import Epoch
from tapewatch.sources.inbox import Inbox
from tapewatch.sources.scratch import cached
from tapewatch.sources.topics import FolderTopic, Topic
from tapewatch.sources.warehouse import Warehouse
from tapewatch.streaming.drain import drain

log = logging.getLogger(__name__)

_BATCH_AGGREGATES = (
    "min(batch_id) AS first",
    "max(batch_id) AS last",
    "count(*) AS total",
    "count_if(is_flagged) AS flagged",
)


@dataclass(frozen=True, order=True)
class BatchCounts:
    """Counts of the trades written for one batch."""

    batch_id: int
    total_trades: int
    flagged_count: int
    clean_count: int


def ingest_topic(
    topic: Topic,
    warehouse: Warehouse,
    runs_df: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[BatchCounts]:
    """Ingest a topic's backlog: batch by batch from a folder, or all available messages from a broker."""
    if isinstance(topic, FolderTopic):
        return ingest_deliveries(
            topic.inbox(warehouse.spark), warehouse, runs_df, thresholds
        )
    return ingest(topic.subscribe(warehouse.spark), warehouse, runs_df, thresholds)


def ingest(
    messages_df: DataFrame,
    warehouse: Warehouse,
    runs_df: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    checkpoint: str | None = None,
    arrivals: Iterable[object] | None = None,
) -> list[BatchCounts]:
    """Ingest all available messages into raw_trades, cleaned_trades and flagged_trades, then stop.

    Each batch is scored independently, regardless of backlog size. The ingestion time is the batch's
    run start time in `runs_df`, falling back to the current time. The checkpoint is stored in the
    warehouse unless `checkpoint` is given. With `arrivals` (see `drain`), the query keeps running
    and processes each arrival in turn.

    The three writes are idempotent but not atomic. If the job fails between them, the next run
    retries the epoch and each write overwrites its previous attempt.
    """
    batch_counts: list[BatchCounts] = []
    drain(
        # Add the ingestion time on the stream, where Spark reuses the original timestamp for a retried epoch.
        _build_raw_trades(messages_df, runs_df),
        checkpoint or warehouse.path("checkpoints/ingest"),
        lambda trades_df, epoch: batch_counts.extend(
            _store_trades(trades_df, epoch, warehouse, thresholds)
        ),
        arrivals=arrivals,
    )
    return batch_counts


def ingest_deliveries(
    inbox: Inbox,
    warehouse: Warehouse,
    runs_df: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[BatchCounts]:
    """Ingest an inbox's pending message batches as `ingest` does, one epoch per batch, oldest first.

    Spark splits a file backlog by count or size, which could spread a batch across epochs. To avoid
    that, this streams the inbox's notifications, and each epoch reads the batch its notification
    refers to. After a failure, only that batch is retried.
    """
    batch_counts: list[BatchCounts] = []

    def process_delivery(notifications_df: DataFrame, epoch: Epoch) -> None:
        [notification] = notifications_df.collect()
        trades_df = _build_raw_trades(
            inbox.read_delivery(notification.batch_id, notification.delivery), runs_df
        )
        if runs_df is None:
            trades_df = trades_df.withColumn(
                "ingestion_timestamp", timestamp_micros(lit(notification.clock))
            )
        batch_counts.extend(_store_trades(trades_df, epoch, warehouse, thresholds))

    timestamped_df = inbox.notices().withColumn(
        "clock", unix_micros(current_timestamp())
    )
    drain(
        timestamped_df,
        warehouse.path("checkpoints/ingest-deliveries"),
        process_delivery,
    )
    return batch_counts


def _build_raw_trades(messages_df: DataFrame, runs_df: DataFrame | None) -> DataFrame:
    return with_ingestion_time(
        filter_valid_trades(decode_messages(messages_df)), runs_df
    ).select(*RAW_TRADES)


def _store_trades(
    trades_df: DataFrame, epoch: Epoch, warehouse: Warehouse, thresholds: Thresholds
) -> list[BatchCounts]:
    if trades_df.isEmpty():
        log.info("epoch %d: no valid trades", epoch.number)
        return []
    # Score the raw trades read back from storage, so the JSON is parsed once and never cached.
    raw_df = warehouse.raw_trades.append(trades_df, epoch)
    observation = Observation()
    with cached(
        with_trade_time(score_trades(raw_df, thresholds)).drop("timestamp")
    ) as scored_df:
        cleaned_df = warehouse.cleaned_trades.append(
            scored_df.observe(observation, *map(expr, _BATCH_AGGREGATES)), epoch
        )
        warehouse.flagged_trades.append(scored_df.where("is_flagged"), epoch)
    min_batch_id, max_batch_id, total, flagged = (
        observation.get[name] for name in ("first", "last", "total", "flagged")
    )
    if min_batch_id == max_batch_id:
        batch_counts = [BatchCounts(min_batch_id, total, flagged, total - flagged)]
    else:
        batch_counts = sorted(
            BatchCounts(*row) for row in count_trades_per_batch(cleaned_df).collect()
        )
    for counts in batch_counts:
        log.info("stored %s", counts)
    return batch_counts
