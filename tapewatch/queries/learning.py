"""Queries that train and apply models on trade data."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs.training import train_abuse_type_model, train_suspicion_model
from tapewatch.models import anomaly, intraday, peer_groups, rule_weights
from tapewatch.operators.cleaning import filter_timed_trades
from tapewatch.operators.scoring import with_baselines
from tapewatch.queries.common import (
    read_scored_feed,
    create_scratch_warehouse,
    read_timed_feed,
    read_valid_feed,
    read_valid_history,
)
from tapewatch.sources.scratch import create_scratch_folder


def suspicious_trade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled historical trades and predict the probability that each new trade is suspicious."""
    model_dir = create_scratch_folder(spark, "suspicion-model")
    return train_suspicion_model(
        read_valid_history(spark, data_dir), read_valid_feed(spark, data_dir), model_dir
    )


def abuse_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to distinguish wash trades, spoofing and normal trades."""
    model_dir = create_scratch_folder(spark, "type-model")
    return train_abuse_type_model(
        read_valid_history(spark, data_dir), read_valid_feed(spark, data_dir), model_dir
    )


def learned_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weight of each data rule in the risk score."""
    return rule_weights.learned_rule_weights(read_scored_feed(spark, data_dir))


def trader_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traders by trading behaviour to identify outliers within each peer group."""
    return peer_groups.trader_peer_groups(read_valid_feed(spark, data_dir))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trades by a joint anomaly score over size and price."""
    scores_df = anomaly.anomaly_scores(with_baselines(read_valid_feed(spark, data_dir)))
    return scores_df.select("record_id", "trade_id", "anomaly_score", "is_anomaly")


def intraday_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each symbol's intraday trade distribution, then compare the feed against it."""
    shares_df = intraday.learn_intraday_shares(
        filter_timed_trades(read_valid_history(spark, data_dir))
    )
    stored_shares_df = create_scratch_warehouse(spark).replace(
        "intraday_shares", shares_df
    )
    return intraday.compare_with_feed(
        stored_shares_df, read_timed_feed(spark, data_dir)
    )
