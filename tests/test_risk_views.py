"""Tests for risk views by trader, desk, symbol and rule, using hand-computed expected results."""

import math
from datetime import date
from hashlib import md5
from itertools import count

import pytest

from tests.building import buy, timestamp_at, sell, make_history_records
from tests.comparing import values

# The mean price is 12, so ANNA's last trade triggers the size, price and label rules; the others trigger none.
TRADES_WITH_ONE_HIGH_ALERT = [
    {},
    {},
    {"exchange": "exb"},
    {"quantity": 50_000, "price": 18.0, "is_suspicious": True},
]
SUSPICIOUS_BERT_TRADE = {
    "trader_id": "BERT",
    "trader_desk": None,
    "price": 12.0,
    "is_suspicious": True,
}


def test_trader_features_ignore_nulls_and_count_exact_type_matches(query):
    history = make_history_records(
        {"quantity": 2**31 - 1, "trade_value": None, "suspicious_type": "WASH_TRADE"},
        {
            "quantity": 2,
            "is_suspicious": True,
            "suspicious_type": "spoofing",
            "ingestion_timestamp": timestamp_at(-9),
        },
        {
            "quantity": 3,
            "is_suspicious": None,
            "suspicious_type": "SPOOFING",
            "trade_value": 500.0,
        },
        {"trader_desk": None, "trade_value": None},
        {"quantity": -1, "ingestion_timestamp": timestamp_at(9)},
    )
    features = query("trader_features", history=history)
    assert values(features, *features.columns[1:]) == [
        (
            None,
            1,
            100,
            100.0,
            100,
            None,
            None,
            0,
            0,
            0,
            0.0,
            timestamp_at(0),
            timestamp_at(0),
        ),
        (
            "Equities",
            3,
            2**31 + 4,
            (2**31 + 4) / 3,
            2**31 - 1,
            1500.0,
            750.0,
            1,
            1,
            1,
            33.33,
            timestamp_at(-9),
            timestamp_at(0),
        ),
    ]


def test_rollup_distinguishes_null_desk_from_grand_total(query):
    rollup = query(
        "desk_risk_rollup", *TRADES_WITH_ONE_HIGH_ALERT, SUSPICIOUS_BERT_TRADE
    )
    assert values(rollup, *rollup.columns) == [
        ("all", None, None, 5, 2, 1, 2, 901_200.0),
        ("desk", None, None, 1, 1, 0, 1, 1_200.0),
        ("desk", "Equities", None, 4, 1, 1, 1, 900_000.0),
        ("desk_exchange", None, "EXA", 1, 1, 0, 1, 1_200.0),
        ("desk_exchange", "Equities", "EXA", 3, 1, 1, 1, 900_000.0),
        ("desk_exchange", "Equities", "EXB", 1, 0, 0, 0, 0.0),
    ]


def test_top_trader_share_is_null_for_symbol_without_alerts(query):
    report = query(
        "symbol_risk_report",
        *TRADES_WITH_ONE_HIGH_ALERT,
        SUSPICIOUS_BERT_TRADE,
        SUSPICIOUS_BERT_TRADE,
        {"stock_symbol": "calm"},
    )
    assert values(report, *report.columns) == [
        ("ACME", 6, 0, 1, 1, 3, 3, 2, 2 / 3),
        ("CALM", 1, 0, 0, 0, 0, 0, 0, None),
    ]


def test_top_traders_limits_to_ten_and_breaks_ties_by_id(query):
    trades = [
        {"trader_id": trader_id, "is_suspicious": True} for trader_id in "ABCDEFGHIJKZZ"
    ]
    top_traders = query(
        "top_traders_per_desk", *trades, {"trader_id": "Z"}, {"trader_desk": "FX"}
    )
    assert values(top_traders, *top_traders.columns[1:]) == [
        (1, "Z", 2, 2, 3),
        *[
            (rank, trader_id, 1, 1, 1)
            for rank, trader_id in enumerate("ABCDEFGHI", start=2)
        ],
    ]


def test_rule_and_label_risk_bands_are_independent(query):
    risk_bands = query(
        "trader_rule_risk",
        *[{}] * 9,
        {"quantity": 50_000},
        {"trader_id": "BERT", "is_suspicious": True},
    )
    assert values(risk_bands, *risk_bands.columns) == [
        ("ANNA", 10, 1, 0, 10.0, 0.0, "MEDIUM RISK", "CLEAN"),
        ("BERT", 1, 0, 1, 0.0, 100.0, "CLEAN", "HIGH RISK"),
    ]


def test_size_drift_requires_twenty_trades_in_both_history_and_feed(query):
    history = make_history_records(
        *[{"quantity": 99}] * 20,
        *[{"trader_id": name} for name in ("SAME", "FEW")] * 20,
    )
    incoming = [
        *[{}] * 20,
        *[{"trader_id": "SAME", "quantity": 999}] * 20,
        *[{"trader_id": "FEW"}] * 19,
    ]
    drift = query("trader_size_drift", *incoming, history=history)
    assert values(drift, "trader_id", "drift", "is_shifted") == [
        ("ANNA", pytest.approx(2 * 20 / 25 * math.log(21)), True),
        ("SAME", 0.0, False),
    ]


def test_rule_overlap_lists_observed_combinations(query):
    overlap = query(
        "rule_overlap",
        *TRADES_WITH_ONE_HIGH_ALERT,
        {**SUSPICIOUS_BERT_TRADE, "is_suspicious": None},
    )
    assert values(overlap, *overlap.columns) == [
        (False, False, False, False, 0, 4, 2, 400),
        (False, True, True, True, 3, 1, 1, 50_000),
    ]


def test_backtest_counts_exclude_unlabelled_trades(query):
    results = query(
        "rule_backtest",
        *TRADES_WITH_ONE_HIGH_ALERT,
        SUSPICIOUS_BERT_TRADE,
        {**SUSPICIOUS_BERT_TRADE, "is_suspicious": None},
    )
    assert values(results, *results.columns) == [
        *[(rule, 1, 0, 1, 3, 1.0, 0.5) for rule in ("any", "price", "spoofing")],
        ("volume", 0, 0, 2, 3, None, 0.0),
    ]


def test_threshold_sweep_limits_are_inclusive(query):
    trades = [
        {"quantity": 30_000, "is_suspicious": label} for label in (True, False, None)
    ]
    sweep = query("threshold_sweep", *trades)
    flagged_counts = (3, 1, 1, 0)
    unflagged_counts = (0, 0, 0, 1)
    expected = {
        10_000: flagged_counts,
        30_000: flagged_counts,
        50_000: unflagged_counts,
        100_000: unflagged_counts,
    }
    assert values(sweep, "size_limit", *sweep.columns[3:]) == [
        (n, *expected[n]) for n in expected for _ in range(16)
    ]


def test_size_rule_detects_injected_spoofing_but_not_wash_trades(query):
    def find_id_in_bucket(bucket: int) -> str:
        return next(
            str(n)
            for n in count()
            if int(md5(f"42:{n}".encode()).hexdigest()[:8], 16) % 100 == bucket
        )

    recall = query(
        "injected_scenario_recall",
        *[{"trade_id": find_id_in_bucket(bucket)} for bucket in (89, 90, 95)],
    )
    assert values(recall, *recall.columns) == [
        ("NONE", 1, 0, 0, 0, 0, 0.0),
        ("SPOOFING", 1, 0, 1, 0, 1, 1.0),
        ("WASH_TRADE", 2, 0, 0, 0, 0, 0.0),
    ]


def test_detector_label_agreement_is_computed_per_record(query):
    wash_trades = [
        buy(0, suspicious_type="WASH_TRADE"),
        sell(60, suspicious_type="wash_trade"),
        sell(60),
    ]
    spoof_trades = [
        sell(500, quantity=50_000),
        buy(560, quantity=1_000, suspicious_type="SPOOFING"),
    ]
    agreement = query("detector_label_agreement", *wash_trades, *spoof_trades)
    assert values(agreement, *agreement.columns) == [
        ("SPOOFING", 0, 1, 1, 3),
        ("WASH_TRADE", 1, 2, 0, 2),
    ]


def test_daily_rescoring_ignores_batches_and_splits_at_midnight_utc(query):
    midnight = 14 * 3_600
    trades = [
        buy(0, price=6.0),
        buy(midnight - 1e-6, batch_id=5, quantity=300),
        buy(midnight),
    ]
    scored = query("rescore_by_trade_day", *trades)
    assert values(scored, *scored.columns[2:], by="record_id") == [
        *[(date(2025, 3, 3), 200.0, 8.0, 1, True)] * 2,
        (date(2025, 3, 4), 100.0, 10.0, 0, False),
    ]


def test_trailing_baseline_requires_five_trades_and_uses_last_twenty(query):
    sizes = [100] * 4 + [10_000] + [100] * 20 + [500, 599]
    spikes = query("trailing_volume_spikes", *[buy(0, quantity=size) for size in sizes])
    assert values(spikes, "record_id", *spikes.columns[4:]) == [(25, 20, 100.0, 5.0)]


def test_price_outliers_use_median_absolute_deviation(query):
    prices_by_symbol = {
        "ACME": [9, 10, 11, 12, 13, 100],
        "FEW": [9, 10, 11, 100],
        "FLAT": [10, 10, 10, 11, 100],
    }
    trades = [
        {"stock_symbol": symbol, "price": float(price)}
        for symbol, prices in prices_by_symbol.items()
        for price in prices
    ]
    outliers = query("robust_price_outliers", *trades)
    assert values(outliers, *outliers.columns[2:]) == [
        ("ACME", 100.0, 11.5, 1.5, pytest.approx(0.6745 * 88.5 / 1.5))
    ]


def test_trader_rings_are_connected_components_of_pairs_with_three_matches(query):
    trader_pairs = ["AB", "BA", "AB", "BC", "BC", "BC", "CD", "CD"]
    sells = [
        sell(1_000 * index, trader_id=pair[0])
        for index, pair in enumerate(trader_pairs)
    ]
    buys = [
        buy(1_000 * index + 60, trader_id=pair[1])
        for index, pair in enumerate(trader_pairs)
    ]
    rings = query("trader_rings", *sells, *buys)
    assert values(rings, *rings.columns) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
    ]
