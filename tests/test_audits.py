"""Tests for the feed and trade history audits, with hand-computed expected results."""

import math

from tests.building import buy, timestamp_at, make_history_records
from tests.comparing import values

SECONDS_PER_DAY = 86_400


def make_runs(*start_seconds: float) -> list[dict]:
    return [
        {"batch_id": batch_id, "started_at": timestamp_at(start)}
        for batch_id, start in enumerate(start_seconds)
    ]


def test_amended_trades_include_reverted_changes_and_history_corrections(query):
    reverted = [
        {"trade_id": "reverted", "quantity": quantity}
        for quantity in (100, 60_000, 100)
    ]
    unchanged = [
        {"trade_id": "resent"},
        {"trade_id": "resent", "trader_id": "BERT", "quantity": 1},
    ]
    history = make_history_records({"trade_id": "corrected"}, {"trade_id": "resent"})
    amended_df = query(
        "amended_trades",
        *reverted,
        *unchanged,
        {"trade_id": "corrected", "price": 11.0},
        history=history,
    )
    assert values(amended_df, "trade_id", *amended_df.columns[3:]) == [
        ("corrected", 2, 1, 100, 100, 10.0, 11.0, 0, False),
        ("reverted", 3, 0, 100, 60_000, 10.0, 10.0, 0, True),
    ]


def test_weekday_session_bounds_are_inclusive(query):
    open_time, close_time = -2_700, 19_800
    off_hours_df = query(
        "off_hours_trades",
        *map(
            buy,
            (
                open_time - 1e-6,
                open_time,
                close_time,
                close_time + 1e-6,
                4 * SECONDS_PER_DAY,
                5 * SECONDS_PER_DAY,
            ),
        ),
    )
    assert values(off_hours_df, "record_id", "reason") == [
        (0, "before_open"),
        (3, "after_close"),
        (5, "weekend"),
    ]


def test_notional_tolerance_is_one_cent_from_unrounded_value(query):
    reported_values = [1.0, 1.008, 1.011, -1.0, math.inf, math.nan, None]
    mismatches_df = query(
        "notional_mismatches",
        *[
            {"quantity": 3, "price": 0.3333, "trade_value": value}
            for value in reported_values
        ],
    )
    assert values(mismatches_df, "record_id", "expected_value", "problem") == [
        *[(record_id, 1.0, "differs") for record_id in (2, 3, 4, 5)],
        (6, 1.0, "missing"),
    ]


def test_batch_summary_includes_empty_runs_and_batches_without_runs(query):
    trades = [
        {},
        {"is_suspicious": True},
        {"price": None},
        {"batch_id": 1, "quantity": 0},
        {"batch_id": 7},
    ]
    summary_df = query("batch_summary", *trades, runs=make_runs(0, 1, 2))
    assert values(summary_df, *summary_df.columns) == [
        (0, timestamp_at(0), 3, 2, 1, 1),
        (1, timestamp_at(1), 1, 0, 0, 0),
        (2, timestamp_at(2), 0, 0, 0, 0),
        (7, None, 1, 1, 0, 1),
    ]


def test_field_profile_counts_null_anomalous_and_distinct_values(query):
    desks = ["FX", "fx", " FX", "", None, "FX"]
    prices = [0.0, -0.0, math.nan, math.nan, 1.0, None]
    profile_df = query(
        "feed_field_profile",
        *[{"trader_desk": desk, "price": price} for desk, price in zip(desks, prices)],
    )
    counts = {
        field: tuple(stats)
        for field, *stats in values(profile_df, *profile_df.columns[1:])
    }
    assert len(counts) == 12
    assert counts["trader_desk"] == (6, 1, 2, 4)
    assert counts["price"] == (6, 1, 4, 3)
    assert counts["is_suspicious"] == (6, 0, 0, 1)


def test_duplicates_are_distinguished_from_conflicting_versions(query):
    duplicates = [
        {"trade_id": ""},
        {"trade_id": "", "order_type": "buy", "ingestion_timestamp": timestamp_at(5)},
    ]
    versions = [
        {"trade_id": "V"},
        {"trade_id": "V", "stock_symbol": None},
        {"trade_id": "V", "quantity": 0},
    ]
    result_df = query(
        "duplicate_trade_ids", history=make_history_records(*duplicates, *versions, {})
    )
    assert values(result_df, *result_df.columns) == [
        ("", 2, 1, timestamp_at(0), timestamp_at(5)),
        ("V", 2, 2, timestamp_at(0), timestamp_at(0)),
    ]


def test_side_validation_uppercases_without_trimming(query):
    invalid_df = query(
        "invalid_sides",
        history=make_history_records(
            *[{"order_type": side} for side in ("sell", "buy ", "", None)]
        ),
    )
    assert values(invalid_df, "check_name", "order_type") == [
        ("accepted_values", ""),
        ("accepted_values", "BUY "),
        ("not_null", None),
    ]


def test_record_matching_any_stored_version_is_classified_as_resent(query):
    history = make_history_records(
        {"trade_id": "X", "order_type": None},
        {"trade_id": "X", "ingestion_timestamp": timestamp_at(9)},
    )
    incoming = [
        {"trade_id": "X", "order_type": None},
        {"trade_id": "X", "price": 11.0},
        {"trade_id": "x"},
    ]
    reconciled_df = query("reconcile_feed_with_history", *incoming, history=history)
    assert values(reconciled_df, "record_id", *reconciled_df.columns[3:]) == [
        (0, 2, timestamp_at(9), "resent"),
        (1, 2, timestamp_at(9), "changed"),
    ]


def test_offset_audit_detects_gaps_and_resets_per_partition(query):
    positions = [
        (0, 0, 5),
        (0, 0, 6),
        (0, 0, 9),
        (0, 1, 11),
        (0, 2, 11),
        (0, 3, 12),
        (1, 3, 70),
    ]
    messages = [
        dict(zip(("topic_partition", "batch_id", "msg_offset"), position))
        for position in positions
    ]
    audit_df = query("offset_gap_audit", messages=messages)
    assert values(audit_df, *audit_df.columns[1:]) == [
        (0, 9, 0, 6, "gap", 2),
        (1, 11, 0, 9, "gap", 1),
        (2, 11, 1, 11, "reset", None),
    ]


def test_trade_is_late_only_if_event_time_precedes_previous_run(query):
    trades = [buy(second, batch_id=1) for second in (-1, 0, 60, 101)]
    lag_df = query(
        "ingestion_lag", buy(-5), *trades, buy(batch_id=9), runs=make_runs(0, 100)
    )
    assert values(lag_df, *lag_df.columns) == [
        (0, 1, 0, 0, 5e6, 5e6, 5e6),
        (1, 4, 1, 1, 40e6, 101e6, 101e6),
    ]
