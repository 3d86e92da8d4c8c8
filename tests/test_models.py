"""Test the models by training on historical trades and evaluating on the held-out feed."""

from itertools import batched

import numpy as np
import pandas as pd
import pytest

from tapewatch.jobs.training import train_abuse_type_model, train_suspicion_model
from tapewatch.models.anomaly import anomaly_scores
from tapewatch.models.classifiers import ABUSE_TYPES, SuspicionModel
from tapewatch.models.peer_groups import trader_peer_groups
from tapewatch.models.rule_weights import learned_rule_weights
from tapewatch.operators.cleaning import filter_valid_trades
from tapewatch.operators.messages import decode_messages
from tapewatch.operators.scoring import DATA_RULES, score_trades, with_baselines
from tapewatch.queries import learning, monitors
from tapewatch.queries.common import (
    read_scored_feed,
    read_valid_feed,
    read_valid_history,
)
from tapewatch.schema import MESSAGE_ID
from tapewatch.sources.inputs import read_messages
from tapewatch.streaming.model_scoring import ModelScoring
from tapewatch.streaming.replay import replay
from tests.building import feed, history
from tests.comparing import assert_same_rows, values


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labelled_df: pd.DataFrame) -> float:
    is_positive = labelled_df.is_suspicious.astype(bool)
    return (
        labelled_df.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_suspicion_model_outperforms_base_rate_and_reports_metrics(
    spark, sample_dir, tmp_path
):
    train_df = read_valid_history(spark, sample_dir)
    test_df = read_valid_feed(spark, sample_dir)
    scores = to_pandas(train_suspicion_model(train_df, test_df, str(tmp_path)))
    assert sorted(scores.record_id) == values(test_df, "record_id")
    assert scores.probability.between(0, 1).all()
    assert (scores.is_predicted == (scores.probability >= 0.5)).all()

    labelled_df = scores.merge(
        to_pandas(test_df.select("record_id", "is_suspicious").dropna())
    )
    base_rate = train_df.selectExpr("avg(int(is_suspicious))").first()[0]
    brier_score = ((labelled_df.probability - labelled_df.is_suspicious) ** 2).mean()
    assert area_under_roc(labelled_df) >= 0.85
    assert brier_score <= 0.75 * ((base_rate - labelled_df.is_suspicious) ** 2).mean()
    reported_metrics = tuple(spark.read.parquet(str(tmp_path / "quality")).first())
    assert reported_metrics == pytest.approx(
        (len(labelled_df), area_under_roc(labelled_df), brier_score)
    )


def test_abuse_type_model_meets_macro_f1_threshold_and_reports_confusion_matrix(
    spark, sample_dir, tmp_path
):
    train_df = read_valid_history(spark, sample_dir)
    test_df = read_valid_feed(spark, sample_dir)
    scores = to_pandas(train_abuse_type_model(train_df, test_df, str(tmp_path)))
    counts = pd.crosstab(scores.actual_type, scores.predicted_type)
    f1_scores = [
        2 * counts[label][label] / (counts[label].sum() + counts.loc[label].sum())
        for label in ABUSE_TYPES
    ]
    assert np.mean(f1_scores) >= 0.75
    confusion_rows = spark.read.parquet(str(tmp_path / "confusion")).collect()
    assert all(
        counts.loc[actual, predicted] == count
        for actual, predicted, count in confusion_rows
    )
    assert sum(row.trade_count for row in confusion_rows) == test_df.count()


def test_probabilities_are_independent_of_feed_labels_and_partitioning(
    spark, awkward_dir, request
):
    train_df = read_valid_history(spark, awkward_dir)
    test_df = read_valid_feed(spark, awkward_dir)
    expected = (
        SuspicionModel.fit(train_df)
        .predict(test_df)
        .select("record_id", "probability")
        .toArrow()
    )
    request.getfixturevalue("tiny_slices")
    unlabelled_df = test_df.drop("is_suspicious", "suspicious_type").repartition(3)
    actual = SuspicionModel.fit(train_df.repartition(5)).predict(unlabelled_df)
    assert_same_rows(actual.select("record_id", "probability"), expected)


def test_model_trained_without_positive_labels_predicts_near_zero(spark):
    scores = SuspicionModel.fit(history(spark, {}, {})).predict(
        feed(spark, {"timestamp": None, "order_type": None})
    )
    assert values(scores, "probability") == [pytest.approx(0, abs=0.01)]


def test_stream_scores_rank_suspicious_trades_first(spark, sample_dir):
    scores = to_pandas(monitors.stream_model_scoring(spark, sample_dir))
    valid_df = to_pandas(
        filter_valid_trades(decode_messages(read_messages(spark, sample_dir))).select(
            *MESSAGE_ID, "is_suspicious"
        )
    )
    assert len(scores) == len(scores.merge(valid_df)) == len(valid_df)
    assert area_under_roc(scores.merge(valid_df.dropna())) >= 0.8


def test_stream_scores_are_unchanged_by_restarts(spark, awkward_dir, tmp_path):
    model_path = str(tmp_path / "model")
    SuspicionModel.fit(read_valid_history(spark, awkward_dir)).save(model_path)
    messages = read_messages(spark, awkward_dir)
    with replay(messages) as source:
        for _ in batched(source.arrivals, 3):
            monitor = ModelScoring(spark, str(tmp_path / "restarted"), model_path)
            monitor.drain(source.inbox.stream())
    assert_same_rows(
        monitor.result(),
        ModelScoring(spark, str(tmp_path / "unbroken"), model_path).replay(messages),
    )


def test_rule_weights_converge_to_optimum(spark, data_dir):
    trades = to_pandas(
        read_scored_feed(spark, data_dir)
        .select(*DATA_RULES.values(), "is_suspicious")
        .dropna()
    )
    terms = (
        to_pandas(learning.learned_rule_weights(spark, data_dir))
        .set_index("term")
        .loc[["intercept", *DATA_RULES]]
    )
    design_matrix = np.column_stack(
        [np.ones(len(trades)), trades[list(DATA_RULES.values())]]
    )
    weights = np.log(terms.odds_factor.to_numpy())
    residuals = (
        1 / (1 + np.exp(-design_matrix @ weights)) - trades.is_suspicious.to_numpy()
    )
    gradient = design_matrix.T @ residuals / len(trades) + 0.001 * weights * [
        0,
        1,
        1,
        1,
    ]
    assert gradient == pytest.approx(0, abs=1e-10)
    assert list(terms.trade_count) == list(design_matrix.sum(axis=0))


def test_rule_weights_are_null_without_both_classes(spark):
    weights = learned_rule_weights(
        score_trades(feed(spark, {}, {"quantity": 50_000}, {"is_suspicious": None}))
    )
    expected = [
        ("intercept", None, 2),
        ("price", None, 0),
        ("spoofing", None, 1),
        ("volume", None, 0),
    ]
    assert values(weights, *weights.columns) == expected


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    trades = to_pandas(read_valid_feed(spark, data_dir).orderBy("record_id"))
    mean_quantity = trades.groupby(["batch_id", "trader_id"]).quantity.transform("mean")
    mean_price = trades.groupby(["batch_id", "stock_symbol"]).price.transform("mean")
    features = np.log(
        np.column_stack(
            [
                trades.quantity,
                trades.quantity / mean_quantity,
                trades.price / mean_price,
            ]
        )
    )
    centred = features - features.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred).sum(
        axis=1
    )
    scores = to_pandas(
        learning.trade_anomaly_scores(spark, data_dir).orderBy("record_id")
    )
    assert scores.anomaly_score.to_numpy() == pytest.approx(expected)
    assert list(scores.is_anomaly) == list(expected > 16.27)


@pytest.mark.parametrize(
    "varied", ["price", "trader_id"], ids=["one trader", "one price"]
)
def test_anomaly_scores_are_null_for_singular_covariance(spark, varied):
    choices = {"price": [9.0, 10.0, 12.0], "trader_id": ["A", "B", "C"]}[varied]
    trades = feed(
        spark, *[{"quantity": 2**i, varied: choices[i % 3]} for i in range(8)]
    )
    assert set(
        values(anomaly_scores(with_baselines(trades)), "anomaly_score", "is_anomaly")
    ) == {(None, False)}


def test_peer_groups_have_low_inertia_and_assign_traders_to_nearest_centroid(
    spark, data_dir
):
    traders = (
        to_pandas(learning.trader_peer_groups(spark, data_dir))
        .set_index("trader_id")
        .sort_index()
    )
    quantities = (
        to_pandas(read_valid_feed(spark, data_dir)).groupby("trader_id").quantity
    )
    aggregations = [
        lambda qty: np.log(len(qty)),
        lambda qty: np.log(qty).mean(),
        lambda qty: (qty >= 5_000).mean(),
    ]
    features = quantities.agg(aggregations)[quantities.size() >= 10]
    assert list(traders.index) == list(features.index)
    assert traders[
        ["log_trades", "mean_log_quantity", "large_share"]
    ].to_numpy() == pytest.approx(features.to_numpy())

    points = (features - features.mean()) / features.std(ddof=0)
    clusters = points.groupby(traders.peer_group)
    assigned_distances = np.linalg.norm(points - clusters.transform("mean"), axis=1)
    nearest_distances = np.linalg.norm(
        points.to_numpy()[:, None] - clusters.mean().to_numpy(), axis=2
    ).min(axis=1)
    assert set(traders.peer_group) <= {0, 1, 2, 3}
    assert traders.peer_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.isclose(assigned_distances, nearest_distances).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.45 * (points**2).sum().sum()


def test_identical_traders_have_zero_distance_to_centroid(spark):
    trades = feed(spark, *[{"trader_id": trader} for trader in "AB" * 10])
    assert values(trader_peer_groups(trades), "peer_group", "peer_distance") == [
        (0, 0.0),
        (0, 0.0),
    ]


def test_intraday_model_outperforms_laplace_smoothed_baseline(spark, data_dir):
    slots = to_pandas(learning.intraday_activity_model(spark, data_dir))
    by_symbol = slots.groupby("stock_symbol")
    assert (by_symbol.slot.agg(sorted).map(tuple) == tuple(range(48))).all()
    assert (slots.expected_share > 0).all()
    assert by_symbol.expected_share.sum().to_numpy() == pytest.approx(1)
    baseline_shares = (slots.history_trades + 1) / (
        by_symbol.history_trades.transform("sum") + 48
    )
    assert slots.feed_trades @ np.log(
        slots.expected_share
    ) > slots.feed_trades @ np.log(baseline_shares)
