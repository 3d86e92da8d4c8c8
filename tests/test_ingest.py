import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from tapewatch.jobs import recovery_drill
from tapewatch.jobs.publishing import (
    PublishCounts,
    publish_feed,
    publish_stream,
    quarantine,
)
from tapewatch.operators.messages import encode_messages
from tapewatch.queries.ingestion import publish_trade_feed
from tapewatch.schema import FEED
from tapewatch.sources.epochs import EpochTable
from tapewatch.sources.inbox import Inbox
from tapewatch.sources.inputs import read_feed, read_messages, read_runs
from tapewatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_broker_records,
    to_broker_records,
)
from tapewatch.sources.warehouse import Warehouse
from tapewatch.streaming.ingest import BatchCounts, ingest, ingest_topic
from tapewatch.streaming.replay import replay
from tests.building import DEFAULT_TRADE, feed, make_messages, runs
from tests.comparing import assert_same_rows, values

FACT_TABLES = ("raw_trades", "cleaned_trades", "flagged_trades")


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


def count_fact_rows(warehouse: Warehouse) -> list[int]:
    return [getattr(warehouse, table).read().count() for table in FACT_TABLES]


def simulate_kafka_source(feed_df):
    """Return feed records as Spark's Kafka source would read them from a newly created topic."""
    metadata_exprs = [
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "now() AS timestamp",
    ]
    return to_broker_records(encode_messages(feed_df)).selectExpr("*", *metadata_exprs)


def fail(*_):
    raise OSError("storage is down")


def test_published_records_round_trip_unchanged(spark, data_dir):
    published_df = publish_trade_feed(spark, data_dir)
    assert_same_rows(published_df.select(*FEED), read_feed(spark, data_dir))
    assert published_df.where("msg_key IS DISTINCT FROM stock_symbol").isEmpty()


def test_folder_topic_uses_gzip_and_publishing_is_idempotent(spark, topic):
    first_batch = [{"is_suspicious": True}, {"is_suspicious": None, "price": None}]
    assert publish_feed(feed(spark, *first_batch), topic) == PublishCounts(2, 1, 1)
    assert publish_feed(
        feed(spark, *first_batch, {"batch_id": 1}), topic
    ) == PublishCounts(1, 0, 1)
    assert values(topic.read(spark), "record_id") == [0, 1, 2]
    files = Path(topic.path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"GZIP"}


def test_republishing_batch_sends_only_new_records(spark, topic, warehouse):
    assert publish_feed(feed(spark, {}), topic) == PublishCounts(1, 0, 1)
    ingest_topic(topic, warehouse)
    assert publish_feed(feed(spark, {}, {}, {}), topic) == PublishCounts(2, 0, 2)
    assert publish_feed(feed(spark, {}, {}, {}), topic) == PublishCounts(0, 0, 0)
    assert ingest_topic(topic, warehouse) == [BatchCounts(0, 2, 0, 2)]
    assert values(warehouse.raw_trades.read(), "trade_id") == ["T0", "T1", "T2"]


def test_publish_stream_resumes_from_checkpoint(spark, topic, tmp_path):
    source_dir = str(tmp_path / "feed")
    checkpoint_dir = str(tmp_path / "progress")
    for batch_id in (0, 1):
        feed(spark, {"batch_id": batch_id}).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(source_dir)
        assert publish_stream(
            Inbox(spark, source_dir, FEED).stream(), topic, checkpoint_dir
        ) == [PublishCounts(1, 0, 1)]
    assert values(topic.read(spark), "batch_id") == [0, 1]


def test_each_run_stores_and_reports_only_new_batches(spark, topic, warehouse):
    publish_feed(feed(spark, {}, {"quantity": 50_000}, {"batch_id": 1}), topic)
    assert ingest(topic.subscribe(spark), warehouse) == [
        BatchCounts(0, 2, 1, 1),
        BatchCounts(1, 1, 0, 1),
    ]
    assert ingest(topic.subscribe(spark), warehouse) == []
    publish_feed(feed(spark, {"batch_id": 2, "is_suspicious": True}), topic)
    assert ingest(topic.subscribe(spark), warehouse) == [BatchCounts(2, 1, 1, 0)]
    assert count_fact_rows(warehouse) == [4, 4, 2]


def test_batch_without_valid_trades_creates_no_tables(spark, topic, warehouse):
    publish_feed(feed(spark, {"quantity": 0}), topic)
    assert ingest(topic.subscribe(spark), warehouse) == []
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["checkpoints"]


@pytest.mark.parametrize("failing", FACT_TABLES[1:])
def test_retry_after_partial_write_does_not_duplicate_rows(
    spark, topic, warehouse, monkeypatch, failing
):
    publish_feed(feed(spark, {}, {"quantity": 50_000}), topic)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(getattr(warehouse, failing), "append", fail)
        ingest_topic(topic, warehouse)
    original_timestamps = values(warehouse.raw_trades.read(), "ingestion_timestamp")

    ingest_topic(topic, warehouse)
    assert count_fact_rows(warehouse) == [2, 2, 1]
    assert (
        values(warehouse.cleaned_trades.read(), "ingestion_timestamp")
        == original_timestamps
    )


def test_new_checkpoint_does_not_overwrite_stored_batches(spark, warehouse, tmp_path):
    for batch_id in (0, 1):
        topic = FolderTopic(str(tmp_path / f"topic-{batch_id}"))
        publish_feed(feed(spark, {"batch_id": batch_id}), topic)
        ingest(
            topic.subscribe(spark),
            warehouse,
            checkpoint=str(tmp_path / f"progress-{batch_id}"),
        )
    assert values(warehouse.raw_trades.read(), "batch_id") == [0, 1]


def test_folder_topic_backlog_is_ingested_in_one_epoch_per_batch(
    spark, topic, warehouse
):
    publish_feed(
        feed(
            spark, *[{"batch_id": batch_id} for batch_id in (10, 2, 9, 2)]
        ).repartition(4),
        topic,
    )
    assert [batch.total_trades for batch in ingest_topic(topic, warehouse)] == [2, 1, 1]
    assert values(warehouse.raw_trades.read_with_epoch(), "epoch", "batch_id") == [
        (0, 2),
        (0, 2),
        (1, 9),
        (2, 10),
    ]


def test_replay_uses_one_epoch_per_batch_and_matches_single_epoch_ingest(
    spark, awkward_dir, tmp_path
):
    per_batch_warehouse = Warehouse(spark, str(tmp_path / "by-batch"))
    single_epoch_warehouse = Warehouse(spark, str(tmp_path / "at-once"))
    with replay(read_messages(spark, awkward_dir)) as replay_source:
        ingest(
            replay_source.inbox.stream(),
            per_batch_warehouse,
            read_runs(spark, awkward_dir),
            arrivals=replay_source.arrivals,
        )
        ingest(
            replay_source.inbox.stream(),
            single_epoch_warehouse,
            read_runs(spark, awkward_dir),
        )
    epochs_df = (
        per_batch_warehouse.raw_trades.read_with_epoch()
        .select("epoch", "batch_id")
        .distinct()
    )
    assert values(epochs_df, "epoch", "batch_id") == list(
        enumerate(replay_source.batch_ids)
    )
    for table in FACT_TABLES:
        assert_same_rows(
            getattr(per_batch_warehouse, table).read(),
            getattr(single_epoch_warehouse, table).read(),
        )


def test_recovery_drill_requires_injected_failure_and_propagates_other_errors(
    spark, tmp_path, monkeypatch
):
    def run_drill(name: str):
        messages_df = make_messages(spark, json.dumps(DEFAULT_TRADE).encode())
        return recovery_drill.run_recovery_drill(
            messages_df, runs(spark, {}), Warehouse(spark, str(tmp_path / name))
        )

    assert values(run_drill("as-planned"), "raw_rows", "cleaned_rows") == [(1, 1)]
    monkeypatch.setattr(recovery_drill._UnavailableTable, "append", EpochTable.append)
    with pytest.raises(recovery_drill.DrillFailed):
        run_drill("no-failure")
    monkeypatch.setattr(recovery_drill._UnavailableTable, "append", fail)
    with pytest.raises(StreamingQueryException, match="storage is down"):
        run_drill("another-failure")


def test_each_backlog_without_headers_is_one_batch_even_after_offset_reset(
    spark, warehouse, tmp_path
):
    log_dir = str(tmp_path / "log")
    for quantities in ([100] * 5 + [2_500], [2_500]):
        kafka_df = simulate_kafka_source(
            feed(spark, *[{"quantity": quantity} for quantity in quantities])
        )
        kafka_df = kafka_df.withColumn(
            "headers", expr("filter(headers, header -> false)")
        )
        kafka_df.write.mode("append").parquet(log_dir)
        ingest(
            from_broker_records(
                spark.readStream.schema(kafka_df.schema).parquet(log_dir)
            ),
            warehouse,
        )
    large_trades_df = warehouse.cleaned_trades.read().where("quantity = 2500")
    assert values(
        large_trades_df, "trader_trade_count", "is_flagged", by="batch_id"
    ) == [(6, True), (1, False)]


def test_feed_sent_through_kafka_connector_is_scored_per_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    """Stub Spark's Kafka connector with a Parquet directory and capture the options passed to it."""
    log_dir = str(tmp_path / "log")
    captured_options = []
    metadata_exprs = ["0 AS partition", "0L AS offset", "now() AS timestamp"]
    schema = (
        "key binary, value binary, headers array<struct<key: string, value: binary>>"
    )

    def stub_format(reader_or_writer, source):
        def capture_options(**options):
            captured_options.append({"format": source, **options})
            return SimpleNamespace(
                save=lambda: reader_or_writer.parquet(log_dir),
                load=lambda: reader_or_writer.schema(schema)
                .parquet(log_dir)
                .selectExpr("*", *metadata_exprs),
            )

        return SimpleNamespace(options=capture_options)

    monkeypatch.setattr(DataFrameWriter, "format", stub_format)
    monkeypatch.setattr(DataStreamReader, "format", stub_format)
    topic = KafkaTopic("broker.invalid:9092")
    assert publish_feed(
        feed(spark, {}, {"batch_id": 1, "price": 50.0}), topic
    ) == PublishCounts(2, 0, 2)
    assert ingest_topic(topic, warehouse) == [
        BatchCounts(0, 1, 0, 1),
        BatchCounts(1, 1, 0, 1),
    ]

    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
    write_options = {
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "10",
        "kafka.compression.type": "gzip",
    }
    read_options = {
        "subscribe": "trades",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert {
        **common_options,
        "topic": "trades",
        **write_options,
    }.items() <= captured_options[0].items()
    assert {**common_options, **read_options}.items() <= captured_options[1].items()


def test_kafka_round_trip_preserves_record_and_batch_ids(spark):
    kafka_df = simulate_kafka_source(
        feed(spark, {"trade_id": "T", "record_id": 5, "batch_id": 7})
    )
    [record] = kafka_df.collect()
    assert (record.key, json.loads(record.value)) == (b"ACME", DEFAULT_TRADE)
    assert dict(record.headers) == {"record_id": b"5", "batch_id": b"7"}
    assert values(from_broker_records(kafka_df), "record_id", "batch_id") == [(5, 7)]


def test_quarantine_is_idempotent(spark, warehouse):
    # Synthetic payload that is not valid UTF-8.
    malformed_df = make_messages(spark, b"\x80\xfe")
    quarantine(malformed_df, warehouse)
    assert values(quarantine(malformed_df, warehouse), "msg_value", "reason") == [
        (b"\x80\xfe", "unreadable")
    ]


def test_quarantine_keeps_all_rejects_when_batch_arrives_in_parts(spark, warehouse):
    batch_df = make_messages(spark, b"", None)
    quarantine(batch_df.where("msg_offset = 0"), warehouse)
    assert values(
        quarantine(batch_df.where("msg_offset = 1"), warehouse), "msg_offset"
    ) == [0, 1]
