import pytest
from pyspark.sql.functions import spark_partition_id

from tapewatch.operators.baselines import (
    score_against_history,
    trailing_price_deviations,
    unmasked_volume_spikes,
)
from tapewatch.operators.scenarios import inject_scenarios
from tapewatch.operators.scoring import Thresholds, score_trades
from tapewatch.queries.common import read_scored_feed
from tests.building import buy, feed, history, make_timed_trades
from tests.comparing import assert_same_rows, get_physical_plan, values

FIVE_SMALL_TRADES = [{"quantity": 100}] * 5

CASES = {
    "a lone trade": ([{}], [0]),
    "exactly five times the mean": (
        [*FIVE_SMALL_TRADES, {"quantity": 2_500}],
        [0, 0, 0, 0, 0, 1],
    ),
    "just under five times the mean": (
        [*FIVE_SMALL_TRADES, {"quantity": 2_499}],
        [0] * 6,
    ),
    "too few trades for a spike": (
        [{"quantity": 1}] * 4 + [{"quantity": 40_000}],
        [0] * 5,
    ),
    "a spike in another batch": (
        [*FIVE_SMALL_TRADES, {"quantity": 2_500, "batch_id": 1}],
        [0] * 6,
    ),
    "a spike by a near namesake": (
        [*FIVE_SMALL_TRADES, {"quantity": 2_500, "trader_id": "anna"}],
        [0] * 6,
    ),
    "the size limit": ([{"quantity": 49_999}, {"quantity": 50_000}], [0, 1]),
    "exactly twenty percent off": ([{"price": 80.0}, {"price": 120.0}], [1, 1]),
    "nineteen percent off": ([{"price": 81.0}, {"price": 119.0}], [0, 0]),
    "labels": ([{"is_suspicious": label} for label in (True, False, None)], [1, 0, 0]),
    "all four rules": (
        [
            *FIVE_SMALL_TRADES,
            {"quantity": 50_000, "price": 20.0, "is_suspicious": True},
        ],
        [0, 0, 0, 0, 0, 4],
    ),
}


@pytest.mark.parametrize(("trades", "scores"), CASES.values(), ids=CASES)
def test_score_trades_assigns_expected_scores_and_flags(spark, trades, scores):
    scored = score_trades(feed(spark, *trades))
    assert values(scored, "risk_score", "is_flagged", by="record_id") == [
        (score, score > 0) for score in scores
    ]


def test_thresholds_are_configurable(spark):
    trades = feed(
        spark, {"quantity": 100, "price": 9.0}, {"quantity": 300, "price": 11.0}
    )
    strict_thresholds = Thresholds(
        volume_ratio=1.5, order_size=300, price_deviation_pct=10
    )
    assert values(
        score_trades(trades, strict_thresholds), "risk_score", by="record_id"
    ) == [1, 3]


def test_equal_prices_have_exactly_zero_deviation(spark):
    assert (
        values(score_trades(feed(spark, *[{"price": 0.1}] * 3)), "price_deviation_pct")
        == [0.0] * 3
    )


def test_baseline_rules_do_not_trigger_without_history(spark):
    incoming = feed(
        spark,
        {"quantity": 500, "price": 12.0},
        {"trader_id": "NEW", "stock_symbol": "NEW"},
    )
    scored = score_against_history(incoming, history(spark, {}))
    assert values(scored, "usual_quantity", "risk_score", by="record_id") == [
        (100.0, 2),
        (None, 0),
    ]


def test_masked_spikes_are_detected_iteratively_largest_first(spark):
    sizes = [10**6, 10**4, 100, *[1] * 10]
    spikes = unmasked_volume_spikes(
        feed(spark, *[{"quantity": size} for size in sizes])
    )
    assert values(spikes, "found_in_round", "quantity") == [
        (1, 10**6),
        (2, 10**4),
        (3, 100),
    ]


def test_extreme_trade_outside_window_does_not_affect_trailing_price(spark):
    trades = make_timed_trades(
        spark,
        buy(0, quantity=2**31 - 1, price=1e18),
        buy(3_000, price=0.25),
        buy(3_601, price=0.5),
    )
    flagged = trailing_price_deviations(trades).where("record_id = 2")
    assert values(flagged, "baseline_trades", "baseline_price") == [(1, 0.25)]


def test_scores_are_independent_of_join_strategy(spark, awkward_dir, settings):
    broadcast_result = read_scored_feed(spark, awkward_dir).toArrow()
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    shuffle_result = read_scored_feed(spark, awkward_dir)
    assert_same_rows(shuffle_result, broadcast_result)
    assert "Broadcast" not in get_physical_plan(shuffle_result)


@pytest.mark.parametrize(
    "identity", ["record_id", "unused"], ids=["with record ids", "without"]
)
def test_scoring_distributes_skewed_duplicates_across_partitions(
    spark, settings, identity
):
    unoptimized_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    settings({**unoptimized_conf, "spark.sql.shuffle.partitions": "32"})
    total_rows = 300_000
    trades = spark.range(total_rows, numPartitions=32).selectExpr(
        f"id AS {identity}",
        *[
            f"if(id % 3 = 0, 'COPY', string(id % 997)) AS {key}"
            for key in ("trader_id", "stock_symbol")
        ],
        *(
            "0L AS batch_id",
            "100 AS quantity",
            "10D AS price",
            "false AS is_suspicious",
        ),
    )
    scored = score_trades(trades).where(
        "volume_spike_ratio = 1 AND price_deviation_pct = 0"
    )
    partition_sizes = values(scored.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == total_rows
    assert max(partition_sizes) < total_rows / 8


def test_injection_rates_and_seed_are_configurable(spark):
    trades = feed(spark, *[{}] * 40)
    wash_trades = inject_scenarios(trades, wash_pct=100, spoof_pct=0)
    assert values(
        wash_trades.groupBy("scenario", "order_type").count(),
        "scenario",
        "order_type",
        "count",
    ) == [
        ("WASH_TRADE", "BUY", 40),
        ("WASH_TRADE", "SELL", 40),
    ]
    assert values(wash_trades, "quantity") != values(
        inject_scenarios(trades, 7, 100, 0), "quantity"
    )
    assert_same_rows(
        inject_scenarios(trades, wash_pct=0, spoof_pct=0).select(*trades.columns),
        trades,
    )
    with pytest.raises(ValueError, match="at most 100"):
        inject_scenarios(trades, wash_pct=60, spoof_pct=60)
