"""Explicit schemas for the input and fact tables, as mappings from column name to Spark SQL type.

Schemas are never inferred from data. Iterating over a schema yields its column names in order, so
``df.select(*RAW_TRADES)`` selects that schema's columns.
"""

TableSchema = dict[str, str]

# The twelve fields of a trade, in message order. Any of them may be null on arrival.
TRADE: TableSchema = {
    "trade_id": "string",
    "trader_id": "string",
    "trader_desk": "string",
    "stock_symbol": "string",
    "exchange": "string",
    "order_type": "string",
    "quantity": "int",
    "price": "double",
    "trade_value": "double",
    "timestamp": "string",
    "is_suspicious": "boolean",
    "suspicious_type": "string",
}

# Recognized values of order_type and suspicious_type.
BUY, SELL = "BUY", "SELL"
WASH_TRADE = "WASH_TRADE"
SPOOFING = "SPOOFING"
NORMAL = "NORMAL"

# Order event types, and the review outcomes that change an alert's state.
NEW = "NEW"
AMEND = "AMEND"
FILL = "FILL"
CANCEL = "CANCEL"
CONFIRMED = "CONFIRMED"
DISMISSED = "DISMISSED"
REOPENED = "REOPENED"


def trade_fields(*names: str) -> TableSchema:
    """Return the schema for the named trade fields, in the order given."""
    return {name: TRADE[name] for name in names}


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


FEED: TableSchema = {"record_id": "bigint", "batch_id": "bigint", **TRADE}

HISTORY: TableSchema = {**TRADE, "ingestion_timestamp": "timestamp"}

RUNS: TableSchema = {
    "batch_id": "bigint",
    "started_at": "timestamp",
    "run_type": "string",
}

# Offsets reset when a topic is recreated, so batch_id is needed to uniquely identify a message.
MESSAGE_ID: TableSchema = {
    "batch_id": "bigint",
    "topic_partition": "bigint",
    "msg_offset": "bigint",
}

MESSAGES: TableSchema = {
    **MESSAGE_ID,
    "broker_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

ORDER_EVENTS: TableSchema = {
    "event_id": "bigint",
    "order_id": "bigint",
    "event_time": "timestamp",
    "event_type": "string",
    **trade_fields("trader_id", "stock_symbol"),
    "side": "string",
    **trade_fields("quantity", "price", "trade_id"),
}

DECISIONS: TableSchema = {
    "decision_id": "bigint",
    "record_id": "bigint",
    "outcome": "string",
    "decided_at": "timestamp",
}

RAW_TRADES: TableSchema = {"batch_id": "bigint", **HISTORY}

CLEANED_TRADES: TableSchema = {
    "batch_id": "bigint",
    **trade_fields(
        "trade_id", "trader_id", "trader_desk", "stock_symbol", "exchange", "order_type"
    ),
    **trade_fields("quantity", "price", "trade_value"),
    "trade_timestamp": "timestamp",
    "ingestion_timestamp": "timestamp",
    "avg_trader_quantity": "double",
    "volume_spike_ratio": "double",
    "avg_stock_price": "double",
    "price_deviation_pct": "double",
    "trader_trade_count": "bigint",
    "risk_score": "int",
    "is_flagged": "boolean",
}

FLAGGED_TRADES: TableSchema = {
    "batch_id": "bigint",
    **trade_fields("trade_id", "trader_id", "stock_symbol", "order_type"),
    **trade_fields("quantity", "price", "trade_value", "suspicious_type"),
    "risk_score": "int",
    "volume_spike_ratio": "double",
    "price_deviation_pct": "double",
    "trade_timestamp": "timestamp",
    "rule_volume_spike": "boolean",
    "rule_spoofing": "boolean",
    "rule_price_deviation": "boolean",
}
