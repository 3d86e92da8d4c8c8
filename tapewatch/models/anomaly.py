"""Unsupervised multivariate anomaly detection on trade size and price, without per-feature thresholds."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, covar_pop, lit

_MEASURES = {
    "log_size": "ln(quantity)",
    "log_size_ratio": "ln(quantity / avg_trader_quantity)",
    "log_price_ratio": "ln(price / avg_stock_price)",
}

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_LIMIT = 16.27

# Standard deviations and correlation matrix eigenvalues below these values are floating-point noise.
_MIN_STDDEV = 1e-12
_MIN_EIGENVALUE = 1e-12


def anomaly_scores(trades: DataFrame, threshold: float = ANOMALY_LIMIT) -> DataFrame:
    """Score trades by squared Mahalanobis distance from the mean. Requires the baseline columns.

    One pass computes the means and covariances, and a second scores the trades. If a feature is constant
    or collinear with the others, the distance is undefined: scores are null and no trade is flagged.
    """
    features = trades.withColumns(
        {name: F.expr(expr) for name, expr in _MEASURES.items()}
    )
    names = list(_MEASURES)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    moments = features.agg(
        *map(avg, names), *[covar_pop(names[i], names[j]) for i, j in pairs]
    ).first()
    covariance = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, moments[len(names) :]):
        covariance[i, j] = covariance[j, i] = value or 0.0

    score = lit(None).cast("double")
    if not _is_singular(covariance):
        score = _squared_distance(
            [col(name) - mean for name, mean in zip(names, moments)], covariance
        )
    scored = features.withColumn("anomaly_score", score).drop(*names)
    return scored.withColumn(
        "is_anomaly", coalesce(col("anomaly_score") > threshold, lit(False))
    )


def _is_singular(covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariance))
    if not (stddevs > _MIN_STDDEV).all():
        return True
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0] < _MIN_EIGENVALUE
    )


def _squared_distance(centred: list[Column], covariance: np.ndarray) -> Column:
    """Compute the squared Mahalanobis distance as a sum of squared whitened features, so it is never negative."""
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    return sum(
        sum(value * weight for value, weight in zip(centred, row)) ** 2
        for row in whitening
    )
