"""Backtests of the rules and detectors against upstream labels and injected abuse scenarios.

The label-based rule is excluded wherever the label is the ground truth, since it agrees by construction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tapewatch.operators.scoring import ANY_DATA_RULE, DATA_RULES, RULES
from tapewatch.operators.spoofing import DEFAULT_PATTERN, SpoofPattern, mark_spoofs
from tapewatch.operators.wash import WASH_WINDOW, mark_wash_legs
from tapewatch.schema import SPOOFING, WASH_TRADE


def rule_overlap(scored: DataFrame) -> DataFrame:
    """Aggregate trade count, distinct traders and total quantity per observed combination of rule outcomes."""
    return scored.groupBy(*RULES.values(), "risk_score").agg(
        count("*").alias("trade_count"),
        count_distinct("trader_id").alias("trader_count"),
        F.sum("quantity").alias("total_quantity"),
    )


def rule_backtest(scored: DataFrame) -> DataFrame:
    """Compute precision and recall on labelled trades for each data rule and for their logical OR."""
    aliases = ("true_positives", "false_positives", "false_negatives", "true_negatives")
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            *_confusion_counts(condition, "is_suspicious", aliases),
        )
        for name, condition in {**DATA_RULES, "any": ANY_DATA_RULE}.items()
    ]
    return (
        scored.agg(array(*rule_counts).alias("rules"))
        .select(inline("rules"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def threshold_sweep(
    trades: DataFrame,
    volume_thresholds: Sequence[int] = (3, 5, 8, 10),
    size_thresholds: Sequence[int] = (10_000, 30_000, 50_000, 100_000),
    price_thresholds: Sequence[int] = (10, 15, 20, 30),
) -> DataFrame:
    """Count alerts, true positives, false positives and false negatives for every threshold combination.

    Requires the baseline columns. Only the highest threshold a trade meets for each rule matters, so
    trades are pre-aggregated by those, and the grid explodes a few hundred rows instead of every trade.
    """
    grid = {
        "volume": ("volume_spike_ratio", volume_thresholds),
        "size": ("quantity", size_thresholds),
        "price": ("price_deviation_pct", price_thresholds),
    }

    def get_max_threshold_met(metric: str, thresholds: Sequence[int]) -> Column:
        return coalesce(
            *[
                when(col(metric) >= value, value)
                for value in sorted(thresholds, reverse=True)
            ]
        )

    buckets = [
        get_max_threshold_met(*spec).alias(f"{rule}_reached")
        for rule, spec in grid.items()
    ]
    # A zero-count row keeps every combination in the result when the input is empty.
    zero_row = trades.sparkSession.sql("SELECT 0L AS count")
    counts = (
        trades.groupBy(*buckets, "is_suspicious")
        .count()
        .unionByName(zero_row, allowMissingColumns=True)
    )
    for rule, (_, thresholds) in grid.items():
        counts = counts.withColumn(
            f"{rule}_limit", explode(lit(sorted(set(thresholds))))
        )
    alert_condition = " OR ".join(f"{rule}_reached >= {rule}_limit" for rule in grid)
    return (
        counts.withColumn("alerts", expr(f"({alert_condition}) IS TRUE"))
        .groupBy("volume_limit", "size_limit", "price_limit")
        .agg(
            expr("sum(if(alerts, count, 0)) AS alert_count"),
            expr("sum(if(alerts AND is_suspicious, count, 0)) AS caught_count"),
            expr("sum(if(alerts AND NOT is_suspicious, count, 0)) AS false_count"),
            expr("sum(if(NOT alerts AND is_suspicious, count, 0)) AS missed_count"),
        )
    )


def detector_label_agreement(
    timestamped_trades: DataFrame,
    wash_window: int = WASH_WINDOW,
    spoof_pattern: SpoofPattern = DEFAULT_PATTERN,
) -> DataFrame:
    """Count records flagged by the detector only, the label only, both or neither, for wash trades and spoofing."""

    def count_agreement(
        flagged: DataFrame, flag_col: str, abuse_type: str
    ) -> DataFrame:
        aliases = ("both_count", "detected_only", "labelled_only", "neither_count")
        counts = _confusion_counts(
            flag_col, f"suspicious_type <=> '{abuse_type}'", aliases
        )
        return flagged.agg(lit(abuse_type).alias("pattern"), *counts)

    wash_counts = count_agreement(
        mark_wash_legs(timestamped_trades, wash_window), "is_wash_leg", WASH_TRADE
    )
    return wash_counts.union(
        count_agreement(
            mark_spoofs(timestamped_trades, spoof_pattern), "is_spoof", SPOOFING
        )
    )


def scenario_recall(scored_scenarios: DataFrame) -> DataFrame:
    """Count each data rule's hits per injected scenario and on the unmodified trades."""
    hits = [count_if(rule).alias(f"{name}_hits") for name, rule in DATA_RULES.items()]
    return (
        scored_scenarios.groupBy("scenario")
        .agg(
            count("*").alias("trade_count"),
            *hits,
            count_if(expr(ANY_DATA_RULE)).alias("any_hits"),
        )
        .withColumn("hit_rate", expr("any_hits / trade_count"))
    )


def _confusion_counts(
    predicted: str, actual: str, aliases: Sequence[str]
) -> list[Column]:
    """Build TP, FP, FN and TN counts, in that order. Rows where either condition is null are excluded."""
    cases = (
        f"({predicted}) AND ({actual})",
        f"({predicted}) AND NOT ({actual})",
        f"NOT ({predicted}) AND ({actual})",
        f"NOT ({predicted}) AND NOT ({actual})",
    )
    return [expr(f"count_if({case}) AS {alias}") for case, alias in zip(cases, aliases)]
