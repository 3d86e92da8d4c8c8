"""Fit data rule weights to the labels using logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tapewatch.operators.scoring import DATA_RULES

_MAX_NEWTON_STEPS = 200


def learned_rule_weights(scored: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Estimate each rule's odds ratio for a positive label, along with the baseline odds.

    Minimises the mean log loss plus `l2_penalty` times the squared rule weights. Three binary rules
    give eight combinations, so Spark aggregates once and the solver runs on eight rows instead of
    scanning the trades on every iteration. The odds factors are null unless both classes are present.
    """
    counts_df = (
        scored.where("is_suspicious IS NOT NULL")
        .groupBy(*DATA_RULES.values())
        .agg(F.count("*"), count_if("is_suspicious"))
    )
    table = np.array(counts_df.collect(), dtype=float).reshape(
        -1, len(counts_df.columns)
    )
    design = np.column_stack([np.ones(len(table)), table[:, :-2]])
    counts, positives = table[:, -2], table[:, -1]

    terms = ["intercept", *DATA_RULES]
    odds_factors = [None] * len(terms)
    if 0 < positives.sum() < counts.sum():
        odds_factors = np.exp(
            _fit_logistic(design, counts, positives, l2_penalty)
        ).tolist()
    rows = [
        (term, factor, int(count))
        for term, factor, count in zip(terms, odds_factors, counts @ design)
    ]
    return scored.sparkSession.createDataFrame(
        rows, "term string, odds_factor double, trade_count bigint"
    )


def _fit_logistic(
    design: np.ndarray, counts: np.ndarray, positives: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit logistic regression by damped Newton's method, capping each step so the Hessian changes little."""
    ridge = np.diag([0.0] + [2 * l2_penalty] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (counts * probs - positives) / counts.sum() + ridge @ weights
        )
        hessian = (
            design.T * (counts * probs * (1 - probs))
        ) @ design / counts.sum() + ridge
        step = np.linalg.lstsq(hessian, gradient)[0]
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            return weights
    raise ArithmeticError(
        f"the rule weights did not converge in {_MAX_NEWTON_STEPS} steps"
    )
