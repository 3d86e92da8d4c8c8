"""Serialize trade records to keyed JSON messages and deserialize them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length, when

from tapewatch.functions.evaluation import evaluate_once
from tapewatch.functions.trade_json import (
    json_types,
    parse_json_values,
    extract_single_trade,
    trade_to_json,
    typed_fields,
)
from tapewatch.operators.cleaning import rejection_reason
from tapewatch.schema import TRADE


def encode_messages(records: DataFrame) -> DataFrame:
    """Replace the trade fields with `msg_key` (the symbol) and `msg_value` (the record as JSON)."""
    payload = {
        "msg_key": col("stock_symbol").cast("binary"),
        "msg_value": trade_to_json().cast("binary"),
    }
    return records.withColumns(payload).drop(*TRADE)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse `msg_value` and add the twelve trade fields. Malformed messages are kept and never raise an error.

    All fields are null unless the value is exactly one complete UTF-8 JSON object. A type mismatch nulls
    only that field, except that a number in a string field, such as a numeric id, is converted to a string.
    """
    json_text = col("msg_value").cast("string")
    # Unpack with a generator to block predicate pushdown; each pushed filter would parse the JSON again.
    fields = expr(
        f"inline(array(struct({', '.join(typed_fields('_trade', '_types'))})))"
    )
    return (
        messages.withColumn("_values", parse_json_values(json_text))
        .withColumn(
            "_trade", evaluate_once(extract_single_trade(col("_values"), json_text))
        )
        .withColumn("_types", json_types("_trade", json_text))
        .select(*messages.columns, fields)
    )


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that cleaning would drop, with the rejection `reason` and their size in bytes."""
    all_fields_null = expr(" AND ".join(f"{field} IS NULL" for field in TRADE))
    return (
        decode_messages(messages)
        .withColumn(
            "reason", when(all_fields_null, "unreadable").otherwise(rejection_reason())
        )
        .where("reason IS NOT NULL")
        .withColumn("value_bytes", octet_length("msg_value"))
        .drop(*TRADE)
    )
