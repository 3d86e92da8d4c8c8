"""Scorecard classifiers trained on the upstream labels of historical trades to score unlabelled ones.

A scorecard assigns points per binary feature, so a compliance officer can interpret the result. The
points are logistic regression coefficients, fitted on one weighted row per combination of features
and label. This is equivalent to fitting on every trade, at the cost of counting them once. There is
no sampling, so training is deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from tapewatch.models.features import FEATURE_INPUTS, FEATURE_EXPRESSIONS, with_features
from tapewatch.schema import NORMAL, SPOOFING, WASH_TRADE
from tapewatch.sources.scratch import materialize

ABUSE_TYPES = (NORMAL, WASH_TRADE, SPOOFING)

# Pseudocount added to each class, so training succeeds even if a class is missing from the data.
_PRIOR_WEIGHT = 2**-10

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class _Scorecard:
    regression: LogisticRegressionModel

    # SQL expression for a trade's zero-based class index, or null if unlabelled.
    label: ClassVar[str]
    class_count: ClassVar[int]

    @classmethod
    def fit(cls, history: DataFrame, l2_penalty: float = 2.0) -> Self:
        """Fit the model on valid historical trades, ignoring unlabelled ones.

        `l2_penalty` shrinks the coefficients towards zero. It does not scale with the number of trades,
        so it regularises rare features in small datasets and has little effect on large ones.
        """
        counts = materialize(cls._training_counts(history))
        total = counts.agg(F.sum("weight")).first()[0]
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=l2_penalty / total,
            standardization=False,
            tol=1e-4,
        ).setMaxIter(_MAX_ITERATIONS)
        # Only a few thousand rows. A single sorted partition makes floating-point sums exactly reproducible.
        examples = counts.coalesce(1).sortWithinPartitions(*counts.columns)
        regression = estimator.fit(
            examples.withColumn("features", array_to_vector(col("traits")))
        )
        if regression.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the scorecard did not converge in {_MAX_ITERATIONS} iterations"
            )
        return cls(regression)

    def save(self, path: str) -> None:
        """Save the model to a new path. Never overwrites an existing model, which a running job may be using."""
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(LogisticRegressionModel.load(path))

    @classmethod
    def _training_counts(cls, history: DataFrame) -> DataFrame:
        # Historical trades have no primary key. Deduplicate into weighted rows so a content hash can serve as one.
        deduplicated = (
            history.groupBy(*FEATURE_INPUTS, F.expr(cls.label).alias("label"))
            .count()
            .withColumn("record_id", xxhash64(*FEATURE_INPUTS, "label"))
        )
        features = array(
            *[F.expr(f"if({expr}, 1, 0)") for expr in FEATURE_EXPRESSIONS]
        ).alias("traits")
        labelled = with_features(deduplicated).where("label IS NOT NULL")
        counts = labelled.groupBy(features, "label").agg(
            F.sum("count").cast("double").alias("weight")
        )
        prior = history.sparkSession.range(cls.class_count, numPartitions=1)
        return counts.union(
            prior.select(
                array_repeat(lit(0), len(FEATURE_EXPRESSIONS)), "id", lit(_PRIOR_WEIGHT)
            )
        )

    def _classify(
        self, trades: DataFrame, scope: Sequence[str], outputs: dict[str, Column]
    ) -> DataFrame:
        """Replace the feature input columns with `outputs`, which may reference `points`, the per-class logit array.

        The logits are plain SQL expressions, so scoring stays in codegen and allocates no vector per trade.
        """
        model, logits = self.regression, []
        for intercept, weights in zip(
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        ):
            terms = [
                f"if({expr}, {weight}D, 0D)"
                for expr, weight in zip(FEATURE_EXPRESSIONS, weights, strict=True)
            ]
            logits.append(F.expr(" + ".join([f"{intercept}D", *terms])))
        passthrough_cols = [
            column for column in trades.columns if column not in FEATURE_INPUTS
        ]
        scored = with_features(trades, scope).withColumn("points", array(*logits))
        return scored.withColumns(outputs).select(*passthrough_cols, *outputs)


class SuspicionModel(_Scorecard):
    """Estimates the probability that a trade is suspicious."""

    label = "int(is_suspicious)"
    class_count = 2

    def predict(self, trades: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Replace the feature input columns with `probability` and `is_predicted` (probability >= 0.5)."""
        scored = self._classify(
            trades,
            scope,
            {"probability": F.expr("1 / (1 + exp(points[0] - points[1]))")},
        )
        return scored.withColumn("is_predicted", col("probability") >= 0.5)


class AbuseTypeModel(_Scorecard):
    """Classifies trades as wash trades, spoofing or normal. Any other label is treated as normal."""

    label = f"decode(suspicious_type, '{WASH_TRADE}', 1, '{SPOOFING}', 2, 0)"
    class_count = len(ABUSE_TYPES)

    def predict(self, trades: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Replace the feature input columns with `predicted_type` and the label, `actual_type`."""
        names = lit(list(ABUSE_TYPES))
        argmax = F.expr("int(array_position(points, array_max(points))) - 1")
        return self._classify(
            trades,
            scope,
            {"actual_type": names[F.expr(self.label)], "predicted_type": names[argmax]},
        )


def evaluate_suspicion_scores(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error (Brier score) over the labelled trades."""
    counts_by_score = scored.groupBy("probability").agg(
        count_if("is_suspicious").cast("double").alias("positives"),
        count_if(~col("is_suspicious")).cast("double").alias("negatives"),
    )
    # The window is unpartitioned, but has at most one row per feature combination. Ties count as 0.5.
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("probability")) - col("negatives") / 2
    )
    squared_error = (
        "positives * pow(1 - probability, 2) + negatives * pow(probability, 2)"
    )
    return counts_by_score.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS labelled_trades",
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS area_under_roc",
        f"try_divide(sum({squared_error}), sum(positives + negatives)) AS mean_squared_error",
    )


def abuse_type_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count trades by actual and predicted abuse type."""
    return predictions.groupBy("actual_type", "predicted_type").agg(
        count("*").alias("trade_count")
    )
