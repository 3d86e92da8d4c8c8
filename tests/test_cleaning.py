import math
from datetime import UTC, datetime, timedelta

from tapewatch.operators.cleaning import (
    clean_trades,
    rejection_reason,
    filter_timed_trades,
    filter_valid_trades,
    with_trade_time,
)
from tapewatch.queries.common import read_timed_feed
from tests.building import feed, timestamp_at, runs
from tests.comparing import assert_same_rows, get_physical_plan, values

REJECTION_CASES = [
    ({"trade_id": None, "quantity": 0}, "no_trade_id"),
    ({"trader_id": None}, "no_trader_id"),
    ({"stock_symbol": None}, "no_stock_symbol"),
    ({"quantity": None}, "no_quantity"),
    ({"price": None, "quantity": -1}, "no_price"),
    ({"quantity": 0}, "bad_quantity"),
    ({"quantity": -1, "price": -1.0}, "bad_quantity"),
    *[
        ({"price": price}, "bad_price")
        for price in (0.0, -1.0, math.nan, math.inf, -math.inf)
    ],
]

PARSEABLE_TIMESTAMPS = {
    "2025-03-03T10:00:00": timestamp_at(0),
    "2025-03-03 10:00:00.5": timestamp_at(0.5),
    "2025-03-03T10:00:00.000001Z": timestamp_at(1e-6),
    "2025-03-03T15:30:00+05:30": timestamp_at(0),
    "2025-03-02T23:00:00-11:00": timestamp_at(0),
    "  2025-03-03T10:00:00 ": timestamp_at(0),
    "2025-03-03": datetime(2025, 3, 3, tzinfo=UTC),
    "2024-02-29T00:00:00": datetime(2024, 2, 29, tzinfo=UTC),
    # This time does not exist in the session time zone: it falls in the DST spring-forward gap.
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
}

# Synthetic, intentionally malformed values.
UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        "now",
        "epoch",
        "2025",
        "10:15:00",
        "03/03/2025 10:15",
        "2025-3-3",
        "2025-03-03T10:00",
    ),
    *(
        "2025-02-29T10:00:00",
        "2025-13-01",
        "2025-03-03T24:00:00",
        "2025-03-03T10:00:60",
    ),
    *("2025-03-03T10:00:00 UTC", "2025-03-03T10:00:00+25:00", "2025-03-03T10:00:00."),
]


def test_invalid_records_are_rejected_with_first_matching_reason(spark):
    feed_df = feed(spark, *[overrides for overrides, _ in REJECTION_CASES])
    assert filter_valid_trades(feed_df).isEmpty()
    reasons = values(
        feed_df.withColumn("reason", rejection_reason()), "reason", by="record_id"
    )
    assert reasons == [reason for _, reason in REJECTION_CASES]


def test_valid_edge_case_records_are_kept(spark):
    edge_cases = [
        {"trade_id": ""},
        {"trader_id": ""},
        {"order_type": None},
        {"timestamp": "?"},
        {"quantity": 2**31 - 1},
    ]
    feed_df = feed(spark, *edge_cases, {"trade_id": "twice"}, {"trade_id": "twice"})
    assert (
        filter_valid_trades(feed_df).count()
        == feed_df.where(rejection_reason().isNull()).count()
        == 7
    )


def test_uppercases_only_symbol_and_side_without_trimming(spark):
    cleaned_df = filter_valid_trades(
        feed(spark, {"stock_symbol": " été", "order_type": "buy ", "exchange": "exa"})
    )
    assert values(cleaned_df, "stock_symbol", "order_type", "exchange") == [
        (" ÉTÉ", "BUY ", "exa")
    ]


def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    trades_df = with_trade_time(
        feed(spark, *[{"timestamp": text} for text in PARSEABLE_TIMESTAMPS])
    )
    assert values(trades_df, "trade_timestamp", by="record_id") == list(
        PARSEABLE_TIMESTAMPS.values()
    )


def test_unparseable_timestamps_become_null(spark):
    feed_df = feed(spark, *[{"timestamp": text} for text in UNPARSEABLE_TIMESTAMPS])
    assert values(with_trade_time(feed_df), "trade_timestamp") == [None] * len(
        UNPARSEABLE_TIMESTAMPS
    )
    assert filter_timed_trades(feed_df).isEmpty()


def test_ingestion_timestamp_is_run_start_and_cleaning_is_idempotent(spark):
    runs_df = runs(spark, {0: timestamp_at(60)})
    cleaned_df = clean_trades(
        feed(spark, {"quantity": 3, "price": 0.1}, {"batch_id": 1}), runs_df
    )
    expected = [(timestamp_at(60), 3 * 0.1), (None, 1000.0)]
    assert (
        values(cleaned_df, "ingestion_timestamp", "trade_value_calc", by="record_id")
        == expected
    )
    assert_same_rows(clean_trades(cleaned_df, runs_df), cleaned_df)


def test_ingestion_timestamp_defaults_to_current_time_without_runs(spark):
    [ingested_at] = values(clean_trades(feed(spark, {})), "ingestion_timestamp")
    assert abs(ingested_at - datetime.now(UTC)) < timedelta(minutes=5)


def test_filters_are_pushed_down_and_timestamp_is_parsed_once(spark, sample_dir):
    plan = get_physical_plan(
        read_timed_feed(spark, sample_dir).where("trade_micros > 0").select("trader_id")
    )
    assert "GreaterThan(quantity,0)" in plan
    assert "trader_desk" not in plan
    assert plan.count("try_cast") == 1
