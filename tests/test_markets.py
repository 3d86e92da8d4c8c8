"""Test price, volume and position queries against hand-computed results."""

from datetime import date

from tests.building import buy, timestamp_at, sell
from tests.comparing import values

SECONDS_PER_DAY = 86_400
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_price_bars_exclude_window_end_and_break_ties_by_record_id(query):
    boundary_trades = [buy(299, price=9.0, record_id=-(2**63)), buy(300, price=1.0)]
    bars = query(
        "price_bars",
        buy(0, price=12.0, record_id=2**63 - 1),
        buy(0, quantity=200),
        *boundary_trades,
    )
    assert values(bars, *bars.columns[1:]) == [
        (timestamp_at(0), 10.0, 12.0, 9.0, 9.0, 3, 400, 10.25),
        (timestamp_at(300), 1.0, 1.0, 1.0, 1.0, 1, 100, 1.0),
    ]


def test_volume_spike_requires_three_prior_trading_days(query):
    baseline_trades = [buy(day * SECONDS_PER_DAY) for day in (0, 1, 5)]
    spike_trades = [
        buy(9 * SECONDS_PER_DAY, quantity=250, trader_id=name)
        for name in ("BERT", "ANNA")
    ]
    short_history = [
        buy(day * SECONDS_PER_DAY, stock_symbol="NEW", quantity=n)
        for day, n in enumerate((1, 1, 900))
    ]
    spikes = query(
        "symbol_volume_spikes", *baseline_trades, *spike_trades, *short_history
    )
    assert values(spikes, *spikes.columns) == [
        ("ACME", date(2025, 3, 12), 500, 100.0, 5.0, "ANNA", 250)
    ]


def test_price_gap_uses_latest_price_on_another_exchange(query):
    ticks = [
        (0, "EXA", 100.0),
        (1, None, 500.0),
        (2, "exb", 104.0),
        (300, "EXB", 95.0),
        (301, "EXB", 50.0),
    ]
    gaps = query(
        "cross_exchange_price_gaps",
        *[buy(ts, exchange=venue, price=price) for ts, venue, price in ticks],
    )
    assert values(gaps, "record_id", *gaps.columns[4:]) == [(3, 0, "EXA", 100.0, -5.0)]


def test_price_impact_uses_latest_market_prices_within_15_minutes(query):
    ticks = [
        buy(ts, price=price)
        for ts, price in ((-900, 8.0), (0, 99.0), (1, 9.0), (900, 10.0), (901, 77.0))
    ]
    impact = query(
        "large_order_price_impact",
        sell(0, quantity=50_000),
        sell(5_000, quantity=50_000),
        *ticks,
    )
    assert values(impact, "record_id", *impact.columns[5:]) == [
        (0, 8.0, 10.0, 25.0),
        (1, None, None, None),
    ]


def test_wash_leg_is_counted_once_on_its_trade_date(query):
    midnight = 14 * 3_600
    shares = query(
        "wash_volume_share",
        buy(midnight - 1),
        sell(midnight),
        sell(midnight + 59),
        sell(midnight + 60),
    )
    assert values(shares, *shares.columns[1:]) == [
        (MONDAY, 100, 1, 100, 1, 1.0),
        (TUESDAY, 300, 2, 200, 1, 2 / 3),
    ]


def test_net_position_accumulates_across_days_and_can_be_short(query):
    trades = [
        sell(SECONDS_PER_DAY, quantity=250, price=0.333),
        buy(0, batch_id=3),
        {"order_type": "HOLD"},
    ]
    positions = query("net_positions", *trades)
    assert values(positions, *positions.columns[2:]) == [
        (MONDAY, 100, 0, 1_000.0, 100),
        (TUESDAY, 0, 250, -83.25, -150),
    ]


def test_realized_profit_uses_fifo_matching(query):
    trades = [
        sell(0, quantity=150, price=12.0),
        buy(2, price=20.0),
        buy(1),
        buy(trader_id="ONLY BUYS"),
    ]
    profits = query("round_trip_profit", *trades)
    assert values(profits, *profits.columns) == [
        ("ANNA", "ACME", 150, 2_000.0, 1_800.0, -200.0, 50)
    ]
