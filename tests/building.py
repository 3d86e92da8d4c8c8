"""Builders for small synthetic trade tables. Tests override only the fields they need."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators.cleaning import filter_timed_trades, filter_valid_trades
from tapewatch.schema import FEED, HISTORY, MESSAGES, RUNS, TableSchema

BASE_TIME = datetime(2025, 3, 3, 10, tzinfo=UTC)

DEFAULT_TRADE = {
    "trade_id": "T",
    "trader_id": "ANNA",
    "trader_desk": "Equities",
    "stock_symbol": "ACME",
    "exchange": "EXA",
    "order_type": "BUY",
    "quantity": 100,
    "price": 10.0,
    "trade_value": 1000.0,
    "timestamp": "2025-03-03T10:00:00",
    "is_suspicious": False,
    "suspicious_type": None,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def buy(seconds: float = 0, **fields) -> dict:
    """Return the field overrides for a BUY trade `seconds` after `BASE_TIME` (Monday 10:00 UTC)."""
    return {
        "order_type": "BUY",
        "timestamp": timestamp_at(seconds).isoformat(),
        **fields,
    }


def sell(seconds: float = 0, **fields) -> dict:
    return buy(seconds, order_type="SELL", **fields)


def make_arrow_table(schema: TableSchema, rows: Iterable[dict]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def table(spark: SparkSession, schema: TableSchema, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_records(overrides: Iterable[dict]) -> list[dict]:
    """Build trade records from defaults and overrides. By default, IDs start at 0 and batch_id is 0."""
    return [
        {
            **DEFAULT_TRADE,
            "record_id": index,
            "batch_id": 0,
            "trade_id": f"T{index}",
            **override,
        }
        for index, override in enumerate(overrides)
    ]


def order_events(*overrides: dict) -> list[dict]:
    """Build events for a single default order with the given overrides. Event IDs start at 0."""
    defaults = {**DEFAULT_TRADE, "order_id": 1, "side": "BUY", "trade_id": None}
    return [
        {**defaults, "event_id": index, **override}
        for index, override in enumerate(overrides)
    ]


def make_event(event_type: str | None, seconds: float, **fields) -> dict:
    return {"event_type": event_type, "event_time": timestamp_at(seconds), **fields}


def make_history_records(*overrides: dict) -> list[dict]:
    """Build trade history records from defaults and overrides."""
    return make_records(
        {"ingestion_timestamp": BASE_TIME, **override} for override in overrides
    )


def feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    return table(spark, FEED, make_records(overrides))


def make_timed_trades(spark: SparkSession, *overrides: dict) -> DataFrame:
    return filter_timed_trades(filter_valid_trades(feed(spark, *overrides)))


def history(spark: SparkSession, *overrides: dict) -> DataFrame:
    return table(spark, HISTORY, make_history_records(*overrides))


def make_messages(spark: SparkSession, *payloads: bytes | None) -> DataFrame:
    metadata = {"batch_id": 0, "topic_partition": 0, "broker_time": BASE_TIME}
    rows = [
        {**metadata, "msg_offset": offset, "msg_value": payload}
        for offset, payload in enumerate(payloads)
    ]
    return table(spark, MESSAGES, rows)


def runs(spark: SparkSession, start_times: dict[int, datetime]) -> DataFrame:
    rows = [
        {"batch_id": batch_id, "started_at": start, "run_type": "manual"}
        for batch_id, start in start_times.items()
    ]
    return table(spark, RUNS, rows)
