"""Generate a synthetic dataset with a high proportion of edge cases.

Few distinct traders and quantities, along with coarse timestamps, make ties and boundary values
common. The data is heavily skewed toward one trader, one symbol and one duplicated trade. Batch IDs
are independent of trade time, and every field is occasionally malformed.
"""

import json
import math
from collections.abc import Sequence
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tapewatch.schema import (
    DECISIONS,
    FEED,
    HISTORY,
    MESSAGES,
    ORDER_EVENTS,
    RUNS,
    TRADE,
)
from tests.building import DEFAULT_TRADE, make_arrow_table, buy, timestamp_at, sell

_SECONDS_PER_DAY = 86_400

# Batch 3 contains only an invalid record, batch 4 is an empty run, and batch 9 is missing from ingest_runs.
_BATCH_IDS = (0, 1, 2, 5, 7, 9)
_RUN_DAYS = {0: 0, 1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 7: 7}

_TYPICAL_VALUES = {
    # The last two sort in opposite orders by code point and by UTF-16 code unit.
    "trader_id": ["HOT"] * 5 + ["A", "B", "C", "D", "a", "A ", "Ａ", "\U0001f600"],
    "trader_desk": ["Equities", "Equities", "FX", "fx", "Événements"],
    "stock_symbol": ["HOT"] * 4 + ["AAA", "aaa", " AAA", "été"],
    "exchange": ["EXA", "exa", "EXB", "EXC"],
    "order_type": ["BUY", "SELL", "BUY", "SELL", "buy", "Sell"],
    "quantity": [1, 10, 100, 100, 100, 100, 1_000, 1_001, 5_000, 49_999, 50_000],
    # These sum exactly in floating point, so a deviation at a threshold does not depend on summation order.
    "price": [100.0] * 6 + [80.0, 99.5, 101.25, 105.0, 120.0, 150.5],
    "is_suspicious": [False] * 5 + [True],
    "suspicious_type": [None] * 5 + ["WASH_TRADE", "SPOOFING"],
}

_MALFORMED_VALUES = {
    "trade_id": [None, ""],
    "trader_id": [None, ""],
    "trader_desk": [None, "", " FX "],
    "stock_symbol": [None, ""],
    "exchange": [None, ""],
    "order_type": [None, "", "BUY ", "HOLD"],
    "quantity": [None, 0, -5, 2**31 - 1],
    "price": [None, 0.0, -0.0, -1.0, math.nan, math.inf, 2.0**30],
    "trade_value": [None, 0.0, -1.0, math.nan, math.inf],
    "timestamp": [
        None,
        "",
        "pending",
        "03/03/2025 10:00",
        "2025-02-30T10:00:00",
        "2025-03-04",
        "1969-12-31T23:59:30",
    ],
    "is_suspicious": [None],
    "suspicious_type": ["", "wash_trade", "OTHER"],
}


def write_tables(
    output_dir: Path,
    feed: Sequence = (),
    messages: Sequence = (),
    history: Sequence = (),
    runs: Sequence = (),
    events: Sequence = (),
    decisions: Sequence = (),
) -> None:
    tables = {
        "trade_feed": (FEED, feed),
        "trade_messages": (MESSAGES, messages),
        "trade_history": (HISTORY, history),
        "ingest_runs": (RUNS, runs),
        "order_events": (ORDER_EVENTS, events),
        "alert_decisions": (DECISIONS, decisions),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    historical_trades = _trades(rng, 500)
    history = [
        {
            **trade,
            "ingestion_timestamp": timestamp_at(
                -rng.randint(1, 6) * _SECONDS_PER_DAY / 2
            ),
        }
        for trade in historical_trades
    ]

    price_ramps = [buy(60 * step, price=100.0 + step) for step in range(5)]
    price_ramps += [
        sell(_SECONDS_PER_DAY + step, price=100.0 - step) for step in range(4)
    ]
    ring_trades = [
        {
            **_generate_trade(rng),
            "stock_symbol": "RING",
            "quantity": 5_000,
            "price": 100.0,
        }
        for _ in range(120)
    ]
    feed_trades = (
        _trades(rng, 1_000)
        + historical_trades[:20]
        + ring_trades
        + [{**DEFAULT_TRADE, **trade} for trade in price_ramps]
    )
    record_ids = rng.sample(range(1, 10**12), len(feed_trades))
    feed = [
        {**trade, "record_id": record_id, "batch_id": rng.choice(_BATCH_IDS)}
        for trade, record_id in zip(feed_trades, record_ids)
    ]
    feed.append({"record_id": 0, "batch_id": 3})

    runs = [
        {
            "batch_id": batch_id,
            "started_at": timestamp_at(day * _SECONDS_PER_DAY),
            "run_type": "manual",
        }
        for batch_id, day in _RUN_DAYS.items()
    ]
    messages = _generate_messages(rng, _trades(rng, 500))
    write_tables(
        output_dir,
        feed,
        messages,
        history,
        runs,
        _generate_order_events(rng, feed),
        _generate_decisions(rng, record_ids),
    )


def _trades(rng: Random, count: int) -> list[dict]:
    """Generate `count` random trades, plus duplicates of one extra trade that make up a third of the result."""
    duplicate_trade = {
        **DEFAULT_TRADE,
        **buy(60),
        "trader_id": "HOT",
        "stock_symbol": "HOT",
        "price": 100.0,
    }
    return [_generate_trade(rng) for _ in range(count)] + [duplicate_trade] * (
        count // 2
    )


def _generate_trade(rng: Random) -> dict:
    trade = {field: rng.choice(values) for field, values in _TYPICAL_VALUES.items()}
    trade["trade_id"] = f"T{rng.randrange(2_000)}"
    trade["trade_value"] = trade["quantity"] * trade["price"]
    trade["timestamp"] = _generate_timestamp(rng)
    return {
        field: (
            rng.choice(_MALFORMED_VALUES[field])
            if rng.random() < 0.03
            else trade[field]
        )
        for field in TRADE
    }


def _generate_timestamp(rng: Random) -> str:
    """Generate a timestamp around 10:00 on Monday, or near market open, close or midnight on any day that week."""
    day = rng.choice([0] * 7 + list(range(7)))
    minutes = rng.choice([0, 0, 0, 0, 10, 15, 30, 60, 120, -47, 313, 328, 838])
    seconds = (
        day * _SECONDS_PER_DAY
        + minutes * 60
        + 30 * rng.randrange(8)
        + rng.choice([0, 0, 0, 1e-6, -1e-6])
    )
    utc_time = timestamp_at(seconds)
    naive_time = utc_time.replace(tzinfo=None)
    formatted_times = [
        naive_time.isoformat(),
        f" {naive_time.isoformat(' ')} ",
        f"{naive_time.isoformat()}Z",
        utc_time.astimezone(timezone(timedelta(hours=-11, minutes=-30))).isoformat(),
    ]
    return rng.choice(formatted_times)


def _generate_messages(rng: Random, trades: list[dict]) -> list[dict]:
    rng.shuffle(trades)
    offsets, messages = {0: 0, 1: 500}, []
    for batch_id, trade in zip(sorted(rng.choices(_BATCH_IDS, k=len(trades))), trades):
        if messages and (messages[-1]["batch_id"], batch_id) == (2, 5):
            offsets[0] = 0
        partition = rng.choice([0, 0, 0, 1])
        offsets[partition] += rng.choice([1] * 50 + [2, 64, 200])
        encoded = json.dumps(trade, ensure_ascii=rng.random() < 0.5).encode()
        # Synthetic payloads, intentionally corrupted for the tests.
        malformed_payloads = [
            None,
            b"",
            b"\x80\xfe",
            b"ping",
            encoded[:-9],
            encoded + encoded,
            b"[" + encoded + b"]",
        ]
        wrong_type_payloads = [
            json.dumps({**trade, field: "12"}).encode()
            for field in ("quantity", "price", "is_suspicious")
        ]
        payload = (
            rng.choice(malformed_payloads + wrong_type_payloads)
            if rng.random() < 0.1
            else encoded
        )
        metadata = {
            "batch_id": batch_id,
            "topic_partition": partition,
            "msg_offset": offsets[partition],
        }
        messages.append(
            {**metadata, "broker_time": timestamp_at(0), "msg_value": payload}
        )
    return messages


def _generate_order_events(rng: Random, feed: list[dict]) -> list[dict]:
    """Generate order events around 10:00 and midnight, with duplicates and one heavily amended and filled order."""

    def build_event(
        order_id: int, event_type: str, seconds: float, trade: dict
    ) -> dict:
        terms = {
            field: trade.get(field)
            for field in ("trade_id", "trader_id", "stock_symbol", "quantity", "price")
        }
        event_fields = {
            "event_type": event_type,
            "event_time": timestamp_at(seconds + rng.choice([0, 0, 0, 1e-6])),
        }
        return {
            "order_id": order_id,
            "side": trade.get("order_type"),
            **event_fields,
            **terms,
        }

    hot_order = {**DEFAULT_TRADE, "stock_symbol": "HOT", "quantity": 400}
    events = [build_event(0, "NEW", 0, hot_order)]
    for _ in range(300):
        amended_order = {**hot_order, "price": rng.choice(_TYPICAL_VALUES["price"])}
        events.append(build_event(0, "AMEND", rng.randrange(200), amended_order))
        events.append(
            build_event(
                0,
                "FILL",
                rng.randrange(200),
                {**hot_order, "quantity": rng.randint(1, 2)},
            )
        )
    for order_id in range(1, 400):
        placed_at = rng.choice([0, 0, 0, 14 * 3_600 - 90]) + 30 * rng.randrange(6)
        events.append(
            build_event(
                order_id, rng.choice(["NEW", "new"]), placed_at, rng.choice(feed)
            )
        )
        for event_type in rng.choices(
            ["CANCEL", "Cancel", "FILL", "fill", "AMEND", "NEW", "FILL "], k=3
        ):
            events.append(
                build_event(
                    order_id,
                    event_type,
                    placed_at + 30 * rng.randint(-1, 5),
                    rng.choice(feed),
                )
            )
    events += [
        {**event, rng.choice(list(event)): None} for event in rng.sample(events, 60)
    ]
    events += rng.choices(events, k=200)
    return [
        {**event, "event_id": event_id}
        for event, event_id in zip(events, rng.sample(range(10**9), len(events)))
    ]


def _generate_decisions(rng: Random, record_ids: list[int]) -> list[dict]:
    """Generate alert decisions at and around run start times, a third of them for a single record."""
    outcomes = [
        "CONFIRMED",
        "confirmed",
        "DISMISSED",
        "Dismissed",
        "REOPENED",
        "ESCALATED",
        " CONFIRMED",
        None,
    ]
    timestamps = [
        None,
        *(
            timestamp_at(day * _SECONDS_PER_DAY + offset)
            for day in range(-1, 9)
            for offset in (0, 1e-6)
        ),
    ]
    reviewed_ids = [
        *rng.choices(record_ids, k=2_000),
        *[record_ids[3]] * 1_000,
        None,
        -1,
    ]
    return [
        dict(
            zip(
                DECISIONS,
                (decision_id, record_id, rng.choice(outcomes), rng.choice(timestamps)),
            )
        )
        for decision_id, record_id in zip(
            rng.sample(range(10**9), len(reviewed_ids)), reviewed_ids
        )
    ]
