import json
import math

from tapewatch.operators.cleaning import filter_valid_trades
from tapewatch.operators.messages import (
    decode_messages,
    encode_messages,
    find_rejected_messages,
)
from tapewatch.schema import TRADE
from tapewatch.sources.inputs import read_feed, read_messages
from tests.building import DEFAULT_TRADE, feed, make_messages
from tests.comparing import assert_same_rows, get_physical_plan, values


def make_payload(**overrides) -> bytes:
    return json.dumps({**DEFAULT_TRADE, **overrides}).encode()


def decode_payloads(spark, *payloads: bytes | None) -> list[dict]:
    return (
        decode_messages(make_messages(spark, *payloads))
        .orderBy("msg_offset")
        .select(*TRADE)
        .toArrow()
        .to_pylist()
    )


def test_malformed_payloads_decode_to_all_nulls(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    payload = make_payload(extra={"legs": [1, {"venue": "X"}]})
    truncated = [payload[:length] for length in range(len(payload))]
    non_objects = [
        None,
        b"ping",
        b"12",
        b"null",
        b'"text"',
        b"[]",
        b"[" + payload + b"]",
    ]
    trailing_data = [
        payload + suffix
        for suffix in (b" x", b"]", b"}", b",", payload, b"," + payload, b",{}] junk")
    ]
    invalid_json = [
        payload.replace(b'"', b"'"),
        payload.replace(b"ANNA", b"AN\xffA"),
        b"\x80\xfe",
    ]
    malformed = truncated + non_objects + trailing_data + invalid_json
    assert decode_payloads(spark, *malformed) == [dict.fromkeys(TRADE)] * len(malformed)


def test_type_mismatch_nulls_only_affected_field(spark):
    type_mismatches = [
        *[("quantity", value) for value in ("12", "", 1.5, 2**31, True, [1], {"n": 1})],
        *[("price", value) for value in ("12.5", "", "NaN", "Infinity", "-INF", False)],
        *[("is_suspicious", value) for value in ("true", 1)],
        ("trade_value", "NaN"),
        *[
            ("trader_id", value)
            for value in ({"a": 1}, True, False, ["x"], [math.nan], {})
        ],
    ]
    trades = decode_payloads(
        spark, *[make_payload(**{field: value}) for field, value in type_mismatches]
    )
    assert trades == [{**DEFAULT_TRADE, field: None} for field, _ in type_mismatches]


def test_json_like_strings_are_preserved(spark):
    json_like = {"trade_id": "true", "trader_desk": '{"a":1}', "exchange": "[x"}
    payload = make_payload(stock_symbol=["x"], trade_value=math.inf, **json_like)
    assert decode_payloads(spark, payload) == [
        {**DEFAULT_TRADE, **json_like, "stock_symbol": None, "trade_value": math.inf}
    ]


def test_decoding_ignores_formatting_and_unknown_fields(spark):
    reordered = json.dumps(dict(reversed(DEFAULT_TRADE.items())), indent=2).encode()
    extra_fields = make_payload(
        Price=1, nested={"quantity": 7, "price": "NaN"}, note="x" * 100_000
    )
    escaped = make_payload().replace(b"ANNA", b"\\u0041NNA")
    variants = [
        reordered,
        extra_fields,
        escaped,
        b" \n" + make_payload(price=10) + b"\r\n",
    ]
    assert decode_payloads(spark, *variants) == [DEFAULT_TRADE] * len(variants)


def test_decoding_casts_numeric_ids_to_strings_and_parses_unquoted_non_finite_numbers(
    spark,
):
    [trade] = decode_payloads(
        spark,
        make_payload(
            trade_id=12345, trader_id="NaN", price=math.nan, trade_value=-math.inf
        ),
    )
    assert (trade["trade_id"], trade["trader_id"], trade["trade_value"]) == (
        "12345",
        "NaN",
        -math.inf,
    )
    assert math.isnan(trade["price"])


def test_encoded_message_is_keyed_by_symbol_and_includes_all_fields(spark):
    messages = encode_messages(
        feed(spark, {"trade_id": "T", "stock_symbol": "été"}, dict.fromkeys(TRADE))
    )
    (key, payload), (null_key, all_null_payload) = values(
        messages, "msg_key", "msg_value", by="record_id"
    )
    assert (key, null_key) == ("été".encode(), None)
    assert list(json.loads(payload).items()) == list(
        {**DEFAULT_TRADE, "stock_symbol": "été"}.items()
    )
    assert json.loads(all_null_payload) == dict.fromkeys(TRADE)


def test_encode_decode_round_trip_preserves_records(spark, awkward_dir):
    edge_case = {
        "trader_desk": 'a\\","price":"NaN"\n\x00',
        "price": math.inf,
        "trade_value": 5e-324,
    }
    records = read_feed(spark, awkward_dir).union(feed(spark, edge_case))
    assert_same_rows(
        decode_messages(encode_messages(records)).select(*records.columns), records
    )


def test_every_message_is_accepted_or_rejected_with_raw_payload(spark):
    df = make_messages(
        spark,
        make_payload(),
        None,
        b"{}",
        make_payload(quantity="7"),
        make_payload(timestamp="?", order_type=""),
    )
    assert values(filter_valid_trades(decode_messages(df)), "msg_offset") == [0, 4]
    assert values(
        find_rejected_messages(df),
        "reason",
        "msg_value",
        "value_bytes",
        by="msg_offset",
    ) == [
        ("unreadable", None, None),
        ("unreadable", b"{}", 2),
        ("no_quantity", make_payload(quantity="7"), len(make_payload(quantity="7"))),
    ]


def test_filtering_valid_trades_does_not_reparse_json(spark, sample_dir):
    trades = decode_messages(read_messages(spark, sample_dir))
    assert get_physical_plan(filter_valid_trades(trades)).count(
        "from_json"
    ) == get_physical_plan(trades).count("from_json")
