"""The wire format of a trade: one UTF-8 JSON object with the twelve trade fields.

NaN and infinity are serialized unquoted, and a quoted string is never a number. Spark both writes and
accepts them quoted, so the few messages with non-finite values take a slower encode and decode path.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    greatest,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tapewatch.schema import TRADE, to_ddl

_STRICT_QUOTES = {"allowSingleQuotes": "false"}
_QUOTED_NON_FINITE = r'("(?:price|trade_value)"\s*:\s*)"(NaN|[+-]?(?:INF|Infinity))"'
_TEXT_FIELDS = [name for name, sql_type in TRADE.items() if sql_type == "string"]
# Randomly generated per process so that it cannot collide with message content.
_END_SENTINEL = uuid.uuid4().hex[:16]


def trade_to_json() -> Column:
    """Serialize the row's trade fields to JSON, including null fields."""
    trade = struct(*TRADE)
    payload = to_json(trade, {"ignoreNullFields": "false"})
    return when(
        _has_non_finite(trade), regexp_replace(payload, _QUOTED_NON_FINITE, "$1$2")
    ).otherwise(payload)


def parse_json_values(payload: Column) -> Column:
    """Parse `payload` into an array of trades followed by an end sentinel, or null if it is invalid JSON.

    Spark stops parsing after the first value. Wrapping the payload in an array forces it to consume
    the whole input, so trailing content invalidates the message instead of being silently ignored.
    """
    json_array = concat(
        lit("["), try_validate_utf8(payload), lit(f',{{"trade_id":"{_END_SENTINEL}"}}]')
    )
    return from_json(json_array, f"array<struct<{to_ddl(TRADE)}>>", _STRICT_QUOTES)


def extract_single_trade(values: Column, payload: Column) -> Column:
    """Return the trade from the output of `parse_json_values(payload)`, or null unless there is exactly one."""
    without_quoted_numbers = parse_json_values(
        regexp_replace(payload, _QUOTED_NON_FINITE, "$1null")
    )
    strictly_typed = when(
        _has_non_finite(get(values, 0)), without_quoted_numbers
    ).otherwise(values)
    return when(get(values, 1)["trade_id"] == _END_SENTINEL, get(strictly_typed, 0))


def json_types(trade_col: str, payload: Column) -> Column:
    """Parse the payload's string fields as variants, only where a field of `trade_col` has an ambiguous type.

    Spark coerces objects, arrays and booleans in string fields to JSON text, which a real string may resemble.
    """
    is_ambiguous = " OR ".join(
        _looks_structured(f"{trade_col}.{name}") for name in _TEXT_FIELDS
    )
    return when(
        expr(is_ambiguous),
        from_json(payload, to_ddl(dict.fromkeys(_TEXT_FIELDS, "variant"))),
    )


def typed_fields(trade_col: str, types_col: str) -> list[str]:
    """Return SQL for the twelve trade fields, nulling objects, arrays and booleans found by `json_types`."""

    def build_field_expr(name: str) -> str:
        if name not in _TEXT_FIELDS:
            return f"{trade_col}.{name}"
        is_not_string = (
            f"schema_of_variant({types_col}.{name}) IS DISTINCT FROM 'STRING'"
        )
        return f"if({_looks_structured(f'{trade_col}.{name}')} AND {is_not_string}, NULL, {trade_col}.{name})"

    return [f"{build_field_expr(name)} AS {name}" for name in TRADE]


def _looks_structured(value: str) -> str:
    return f"(startswith({value}, '{{') OR startswith({value}, '[') OR {value} IN ('true', 'false'))"


def _has_non_finite(trade: Column) -> Column:
    """Check for NaN or infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return greatest(F.abs(trade["price"]), F.abs(trade["trade_value"])) >= float("inf")
