"""Queries for scoring trades against different baselines and backtesting the rules."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import backtests, baselines, scenarios, scoring
from tapewatch.queries.common import (
    read_scored_feed,
    read_timed_feed,
    read_valid_feed,
    read_valid_history,
)


def score_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each trade its batch baselines, all four rules, its score and its flag."""
    return read_scored_feed(spark, data_dir).select(
        *(
            "record_id",
            "batch_id",
            "trade_id",
            "trader_id",
            "stock_symbol",
            "quantity",
            "price",
        ),
        *(
            "avg_trader_quantity",
            "volume_spike_ratio",
            "avg_stock_price",
            "price_deviation_pct",
        ),
        *("trader_trade_count", *scoring.RULES.values(), "risk_score", "is_flagged"),
    )


def rescore_by_trade_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trades against baselines computed per trading day instead of per batch."""
    scored_df = baselines.score_by_trade_day(read_timed_feed(spark, data_dir))
    baseline_cols = ("avg_trader_quantity", "avg_stock_price")
    return scored_df.select(
        "record_id",
        "trade_id",
        "trade_date",
        *baseline_cols,
        "risk_score",
        "is_flagged",
    )


def score_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming trades against historical baselines."""
    scored_df = baselines.score_against_history(
        read_valid_feed(spark, data_dir), read_valid_history(spark, data_dir)
    )
    rule_cols = scoring.DATA_RULES.values()
    return scored_df.select(
        "record_id",
        "trade_id",
        "usual_quantity",
        "usual_price",
        *rule_cols,
        "risk_score",
    )


def trailing_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades at least five times the size of the same trader's recent trades."""
    return baselines.trailing_volume_spikes(read_timed_feed(spark, data_dir))


def trailing_price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades priced far from their symbol's trailing one-hour VWAP."""
    return baselines.trailing_price_deviations(read_timed_feed(spark, data_dir))


def robust_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers against the median, which is robust to a single erroneous price."""
    return baselines.robust_price_outliers(read_valid_feed(spark, data_dir))


def unmasked_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volume spikes masked by larger trades that inflate the baseline."""
    return baselines.unmasked_volume_spikes(read_valid_feed(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which rules fire together and which fire alone."""
    return backtests.rule_overlap(read_scored_feed(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three data rules against the upstream label."""
    return backtests.rule_backtest(read_scored_feed(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of thresholds to show the trade-off between alert volume and recall."""
    return backtests.threshold_sweep(
        scoring.with_baselines(read_valid_feed(spark, data_dir))
    )


def inject_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically inject labelled wash trading and spoofing scenarios into the feed."""
    return scenarios.inject_scenarios(read_valid_feed(spark, data_dir))


def injected_scenario_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rule's recall on the injected trades, without using the label for detection."""
    return backtests.scenario_recall(
        scoring.score_trades(inject_scenarios(spark, data_dir))
    )
