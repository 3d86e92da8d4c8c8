from collections import defaultdict
from random import Random

import pytest

from tapewatch.functions.times import MINUTE, SECOND
from tapewatch.operators.cleaning import filter_timed_trades
from tapewatch.operators.manipulation import (
    detect_front_running,
    detect_marking_the_close,
    detect_price_ramps,
)
from tapewatch.operators.scenarios import inject_scenarios
from tapewatch.operators.spoofing import SpoofPattern, detect_spoof_sequences
from tapewatch.operators.wash import (
    WASH_JOIN_KEYS,
    mark_wash_legs,
    match_wash_pairs_one_to_one,
    find_wash_pairs,
)
from tapewatch.queries.common import read_timed_feed
from tests.building import buy, feed, sell, make_timed_trades
from tests.comparing import values

PAIR_COLUMNS = ("buy_record_id", "sell_record_id")
SECONDS_TO_CLOSE = 5.5 * 3_600


def match_pairs_sequentially(trades_df) -> list[tuple]:
    """Match each trade, in time order, to the earliest unmatched opposite leg from the preceding minute."""
    unmatched_by_key, pairs = defaultdict(list), []
    for trade in (
        trades_df.where("order_type IN ('BUY', 'SELL')")
        .orderBy("trade_micros", "record_id")
        .collect()
    ):
        candidates = unmatched_by_key[tuple(trade[key] for key in WASH_JOIN_KEYS)]
        for candidate in candidates:
            if (
                candidate.order_type != trade.order_type
                and trade.trade_micros - candidate.trade_micros <= MINUTE
            ):
                candidates.remove(candidate)
                legs = {leg.order_type: leg.record_id for leg in (trade, candidate)}
                pairs.append((legs["BUY"], legs["SELL"]))
                break
        else:
            candidates.append(trade)
    return sorted(pairs)


def test_wash_legs_match_within_inclusive_one_minute_window_in_either_order(spark):
    trades_df = make_timed_trades(
        spark, buy(0), sell(60), sell(-60), sell(0), sell(60.000001), sell(-60.000001)
    )
    assert values(find_wash_pairs(trades_df), *PAIR_COLUMNS, "gap_micros") == [
        (0, 1, MINUTE),
        (0, 2, -MINUTE),
        (0, 3, 0),
    ]
    assert values(find_wash_pairs(trades_df, within=SECOND), *PAIR_COLUMNS) == [(0, 3)]


def test_wash_legs_must_match_on_all_join_keys(spark):
    mismatches = [
        {"trader_id": "ANNA "},
        {"stock_symbol": "ACME "},
        {"quantity": 101},
        {"price": 10.01},
    ]
    trades_df = make_timed_trades(
        spark,
        buy(),
        sell(exchange="EXB", batch_id=9),
        *[sell(**overrides) for overrides in mismatches],
    )
    assert values(find_wash_pairs(trades_df), *PAIR_COLUMNS) == [(0, 1)]


def test_all_injected_wash_trades_are_detected(spark):
    injected_df = inject_scenarios(feed(spark, *[buy(second) for second in range(200)]))
    marked_df = mark_wash_legs(filter_timed_trades(injected_df))
    assert values(
        marked_df.select("scenario", "is_wash_leg").distinct(),
        "scenario",
        "is_wash_leg",
    ) == [
        ("NONE", False),
        ("SPOOFING", False),
        ("WASH_TRADE", True),
    ]


def test_one_to_one_pairs_match_sequential_reference(spark, data_dir):
    trades_df = read_timed_feed(spark, data_dir)
    assert values(
        match_wash_pairs_one_to_one(trades_df), *PAIR_COLUMNS
    ) == match_pairs_sequentially(trades_df)


def test_one_to_one_pairs_match_reference_for_long_continuous_sequence(
    spark, tiny_slices
):
    rng = Random(1)
    seconds = [5 * rng.randrange(400) for _ in range(900)]
    # Alternate buy-heavy and sell-heavy periods so that queues of unmatched trades build up, drain and expire.
    trades_df = make_timed_trades(
        spark,
        *[
            (buy if rng.random() < (0.2, 0.8)[s // 150 % 2] else sell)(s)
            for s in seconds
        ],
    )
    assert values(
        match_wash_pairs_one_to_one(trades_df), *PAIR_COLUMNS
    ) == match_pairs_sequentially(trades_df)


def test_spoof_sequence_requires_consecutive_trades(spark):
    next_trades_by_case = {
        "on the limits": [buy(60, quantity=1_000)],
        "at the same time": [sell(0)],
        "too late": [buy(60.000001)],
        "too large": [buy(1, quantity=1_001)],
        "interrupted": [buy(1, quantity=5_000), buy(2)],
        "other symbol": [buy(1, stock_symbol="OTHER")],
    }
    trades = [
        {**trade, "trader_id": name}
        for name, next_trades in next_trades_by_case.items()
        for trade in (sell(quantity=50_000), *next_trades)
    ]
    trades_df = make_timed_trades(spark, *trades)
    assert values(detect_spoof_sequences(trades_df), "trader_id") == [
        "at the same time",
        "on the limits",
    ]
    custom_pattern = SpoofPattern(small_quantity=1_001, within=SECOND)
    assert values(detect_spoof_sequences(trades_df, custom_pattern), "trader_id") == [
        "at the same time",
        "too large",
    ]


def test_marking_the_close_flags_dominant_trader_in_direction_of_price_move(spark):
    closing_trades_by_symbol = {
        "UP": [
            buy(SECONDS_TO_CLOSE, price=11.0, quantity=300),
            sell(SECONDS_TO_CLOSE, price=11.0, trader_id="BERT"),
        ],
        "DOWN": [sell(SECONDS_TO_CLOSE - 900, price=9.0, trader_id="BERT")],
        "SOLD INTO A RISE": [sell(SECONDS_TO_CLOSE, price=11.0)],
        "FLAT": [buy(SECONDS_TO_CLOSE, price=10.1)],
        "AFTER HOURS": [buy(SECONDS_TO_CLOSE + 1, price=11.0)],
    }
    trades = [
        {**trade, "stock_symbol": symbol}
        for symbol, closing_trades in closing_trades_by_symbol.items()
        for trade in (buy(), *closing_trades)
    ]
    flagged_df = detect_marking_the_close(make_timed_trades(spark, *trades))
    assert values(
        flagged_df,
        "stock_symbol",
        "trader_id",
        "net_quantity",
        "volume_share",
        "move_pct",
    ) == [
        ("DOWN", "BERT", -100, 1.0, pytest.approx(-10)),
        ("UP", "ANNA", 300, 0.75, pytest.approx(10)),
    ]


def test_price_ramp_ends_on_time_gap_flat_price_or_side_change(spark):
    rising = [buy(0, price=10.0), buy(60, price=11.0), buy(61, price=12.0)]
    after_gap = [buy(122, price=13.0), buy(123, price=14.0), buy(124, price=14.0)]
    falling = [sell(125, price=10.0), sell(126, price=9.0), sell(127, price=5.0)]
    ramps_df = detect_price_ramps(
        make_timed_trades(spark, *rising, *after_gap, *falling), min_trades=3
    )
    assert values(ramps_df, "first_record_id", "trade_count", "move_pct") == [
        (0, 3, 20.0),
        (6, 3, -50.0),
    ]


def test_front_running_requires_same_side_order_from_another_trader(spark):
    large_orders = [
        buy(second, trader_id="FUND", quantity=50_000) for second in (100, 200)
    ]
    front_running_trades = [buy(40), buy(99), buy(150)]
    benign_trades = [
        buy(39),
        sell(99),
        buy(201),
        buy(99, trader_id="FUND"),
        buy(199, trader_id="FUND"),
    ]
    flagged_df = detect_front_running(
        make_timed_trades(spark, *large_orders, *front_running_trades, *benign_trades),
        min_orders=2,
    )
    assert values(flagged_df, *flagged_df.columns) == [("ANNA", 6, 3, 2, 0.5)]


def test_front_running_counts_all_orders_in_window_despite_own_intervening_large_order(
    spark,
):
    large_orders = [
        buy(second, trader_id="FUND", quantity=50_000) for second in (10, 20, 60, 61)
    ]
    flagged_df = detect_front_running(
        make_timed_trades(spark, buy(0), buy(5, quantity=50_000), *large_orders)
    )
    assert values(flagged_df, "trader_id", "ahead_count", "orders_preceded") == [
        ("ANNA", 1, 3)
    ]


def test_marking_the_close_ignores_weekends(spark):
    friday, saturday = 4 * 86_400, 5 * 86_400
    trades = [
        trade
        for day in (friday, saturday)
        for trade in (buy(day), buy(day + SECONDS_TO_CLOSE, price=11.0))
    ]
    assert [
        day.isoformat()
        for day in values(
            detect_marking_the_close(make_timed_trades(spark, *trades)), "trade_date"
        )
    ] == ["2025-03-07"]


def test_duplicate_trade_does_not_break_price_ramp(spark):
    rising = [buy(step, trade_id=f"R{step}", price=10.0 + step) for step in range(5)]
    assert values(
        detect_price_ramps(make_timed_trades(spark, *rising, rising[2])),
        "trade_count",
        "total_quantity",
    ) == [(5, 500)]
