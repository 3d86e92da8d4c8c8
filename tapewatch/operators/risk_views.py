"""Aggregate alerts by desk, symbol and trader for supervisory reporting."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    ln,
    when,
    zip_with,
)

from tapewatch.functions.measures import TRADE_LEVELS, notional, rate_pct, trader_band
from tapewatch.operators.scoring import ANY_DATA_RULE, RULES
from tapewatch.plans.ranks import top_n_per_group

# Inclusive lower bound of each trade size bucket.
SIZE_CLASSES = (1, 100, 1_000, 5_000, 50_000)


def desk_risk_rollup(scored_trades: DataFrame) -> DataFrame:
    """Return alert totals per desk and exchange, per desk, and overall.

    `grain` distinguishes subtotals from rows whose desk or exchange is null. Trades are pre-aggregated
    per flagged trader, so the rollup's threefold expansion applies to aggregates rather than trades.
    """
    is_flagged = col("is_flagged")
    trader_totals = scored_trades.groupBy(
        "trader_desk",
        F.upper("exchange").alias("exchange"),
        when(is_flagged, col("trader_id")).alias("flagged_trader"),
    ).agg(
        count("*").alias("trades"),
        count_if(is_flagged).alias("flagged"),
        count_if(col("risk_score") >= TRADE_LEVELS["HIGH"]).alias("high"),
        F.sum(when(is_flagged, notional()).otherwise(0.0)).alias("value"),
    )
    totals = trader_totals.rollup("trader_desk", "exchange").agg(
        expr("decode(grouping_id(), 0, 'desk_exchange', 1, 'desk', 'all') AS grain"),
        F.sum("trades").alias("trade_count"),
        F.sum("flagged").alias("flagged_count"),
        F.sum("high").alias("high_count"),
        count_distinct("flagged_trader").alias("flagged_traders"),
        F.sum("value").alias("flagged_value"),
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def symbol_risk_report(scored_trades: DataFrame) -> DataFrame:
    """Return each symbol's alert counts by rule and their concentration among traders."""
    metrics = {
        "trade_count": "true",
        **{f"{name}_hits": rule for name, rule in RULES.items()},
        "flagged_count": "is_flagged",
    }
    return (
        scored_trades.groupBy("stock_symbol", "trader_id")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metrics.items()
            ]
        )
        .groupBy("stock_symbol")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            expr("count_if(flagged_count > 0) AS flagged_traders"),
            expr(
                "try_divide(max(flagged_count), sum(flagged_count)) AS top_trader_share"
            ),
        )
    )


def top_traders_per_desk(scored_trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each desk's watch list: the `top_n` traders by total risk points."""
    trader_totals = scored_trades.groupBy("trader_desk", "trader_id").agg(
        F.sum("risk_score").alias("risk_points"),
        count_if("is_flagged").alias("flagged_count"),
        count("*").alias("trade_count"),
    )
    sort_order = [desc("risk_points"), asc("trader_id")]
    ranked = top_n_per_group(
        trader_totals.where("risk_points > 0"),
        ["trader_desk"],
        sort_order,
        top_n,
        "desk_rank",
    )
    return ranked.select(
        "trader_desk",
        "desk_rank",
        "trader_id",
        "risk_points",
        "flagged_count",
        "trade_count",
    )


def trader_rule_risk(scored_trades: DataFrame) -> DataFrame:
    """Return each trader's rule-based and label-based risk bands, to identify traders the labels miss."""
    return (
        scored_trades.groupBy("trader_id")
        .agg(
            count("*").alias("trade_count"),
            count_if(expr(ANY_DATA_RULE)).alias("rule_hit_count"),
            count_if("is_suspicious").alias("labelled_count"),
        )
        .withColumn("rule_rate_pct", rate_pct("rule_hit_count", "trade_count"))
        .withColumn("label_rate_pct", rate_pct("labelled_count", "trade_count"))
        .withColumns(
            {
                "rule_band": trader_band("rule_rate_pct"),
                "label_band": trader_band("label_rate_pct"),
            }
        )
    )


def trader_size_drift(
    incoming_trades: DataFrame,
    historical_trades: DataFrame,
    drift_threshold: float = 0.25,
    min_trades: int = 20,
    size_buckets: Sequence[int] = SIZE_CLASSES,
) -> DataFrame:
    """Measure the drift between each trader's incoming and historical trade size distributions.

    `drift` is the population stability index (PSI) over the size buckets, with add-one smoothing
    to keep it finite when a bucket is empty.
    """
    bounds = list(pairwise([*size_buckets, 2**31]))

    def compute_size_distribution(trades: DataFrame, prefix: str) -> DataFrame:
        proportions = [
            expr(
                f"(count_if(quantity >= {lower} AND quantity < {upper}) + 1) / (count(*) + {len(bounds)})"
            )
            for lower, upper in bounds
        ]
        return (
            trades.groupBy("trader_id")
            .agg(
                count("*").alias(f"{prefix}_trades"),
                array(*proportions).alias(f"{prefix}_mix"),
            )
            .where(col(f"{prefix}_trades") >= min_trades)
        )

    terms = zip_with(
        "feed_mix",
        "history_mix",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    drift = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        compute_size_distribution(historical_trades, "history")
        .join(compute_size_distribution(incoming_trades, "feed"), "trader_id")
        .select("trader_id", "history_trades", "feed_trades", drift.alias("drift"))
        .withColumn("is_shifted", col("drift") >= drift_threshold)
    )
