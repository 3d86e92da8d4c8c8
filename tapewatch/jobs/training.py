"""Train the classifiers on stored trades and evaluate them on incoming trades."""

import logging

from pyspark.sql import DataFrame

from tapewatch.models.classifiers import (
    AbuseTypeModel,
    SuspicionModel,
    evaluate_suspicion_scores,
    abuse_type_confusion_matrix,
)
from tapewatch.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def train_suspicion_model(
    stored: DataFrame, incoming: DataFrame, folder: str
) -> DataFrame:
    """Train on valid stored trades, then score the incoming trades with the saved model.

    Writes `model`, `scores` and `quality` under the new directory `folder` and returns the scores.
    """
    SuspicionModel.fit(stored).save(f"{folder}/model")
    predictions = SuspicionModel.load(f"{folder}/model").predict(incoming)
    columns = ("record_id", "trade_id", "probability", "is_predicted")
    scores = overwrite_table(
        predictions.select(*columns, "is_suspicious"), f"{folder}/scores"
    )
    _write_and_log_report(evaluate_suspicion_scores(scores), f"{folder}/quality")
    return scores.select(*columns)


def train_abuse_type_model(
    stored: DataFrame, incoming: DataFrame, folder: str
) -> DataFrame:
    """Train on valid stored trades, then classify the incoming trades with the saved model.

    Writes `model`, `scores` and `confusion` under the new directory `folder` and returns the scores.
    """
    AbuseTypeModel.fit(stored).save(f"{folder}/model")
    predictions = AbuseTypeModel.load(f"{folder}/model").predict(incoming)
    scores = overwrite_table(
        predictions.select("record_id", "actual_type", "predicted_type"),
        f"{folder}/scores",
    )
    _write_and_log_report(abuse_type_confusion_matrix(scores), f"{folder}/confusion")
    return scores


def _write_and_log_report(metrics: DataFrame, path: str) -> None:
    """Write a small metrics report to `path` and log each row."""
    for row in sorted(overwrite_table(metrics, path).collect()):
        log.info("%s", row.asDict())
